-- Latest status, type and device per incident, with first/last time and report count.
WITH r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY incidentId ORDER BY "timestamp" DESC,
              status DESC NULLS LAST, type DESC NULLS LAST, deviceId DESC NULLS LAST) AS rn,
         COUNT(*) OVER (PARTITION BY incidentId) AS reports,
         MIN("timestamp") OVER (PARTITION BY incidentId) AS first_reported,
         MAX("timestamp") OVER (PARTITION BY incidentId) AS last_reported
  FROM emergency_data WHERE incidentId IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT incidentId, deviceId, type, status, first_reported, last_reported, reports FROM r WHERE rn = 1
