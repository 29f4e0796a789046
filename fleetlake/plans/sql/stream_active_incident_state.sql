-- Latest status per incident by event time (ties to the greatest status), its time and report count.
WITH r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY incidentId ORDER BY "timestamp" DESC, status DESC NULLS LAST) AS rn,
         COUNT(*) OVER (PARTITION BY incidentId) AS reports
  FROM emergency_data WHERE incidentId IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT incidentId, status, "timestamp" AS last_reported, reports, COALESCE(status = 'Active', false) AS is_active
FROM r WHERE rn = 1
