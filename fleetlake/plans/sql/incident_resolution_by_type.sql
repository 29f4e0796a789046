-- Incidents opened and resolved per type, with mean and exact median minutes to resolution.
WITH r AS (SELECT * FROM emergency_data WHERE incidentId IS NOT NULL AND "timestamp" IS NOT NULL),
o AS (SELECT incidentId, MIN("timestamp") AS opened FROM r WHERE status = 'Active' GROUP BY incidentId),
i AS (SELECT incidentId, opened,
             (SELECT MAX(type) FROM r WHERE r.incidentId = o.incidentId AND status = 'Active' AND "timestamp" = opened) AS type,
             (SELECT MIN("timestamp") FROM r WHERE r.incidentId = o.incidentId AND status = 'Resolved'
                                               AND "timestamp" >= opened) AS resolved FROM o),
m AS (SELECT *, (epoch_us(resolved) - epoch_us(opened)) / 60000000.0 AS minutes FROM i)
SELECT type, COUNT(*) AS opened, COUNT(resolved) AS resolved, COUNT(resolved) / COUNT(*) AS resolved_share,
       AVG(minutes) AS mean_minutes, MEDIAN(minutes) AS median_minutes
FROM m GROUP BY type
