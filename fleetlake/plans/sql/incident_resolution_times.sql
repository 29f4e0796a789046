-- First Active report, first Resolved report at or after it, and the minutes between.
WITH r AS (SELECT * FROM emergency_data WHERE incidentId IS NOT NULL AND "timestamp" IS NOT NULL),
o AS (SELECT incidentId, MIN("timestamp") AS opened FROM r WHERE status = 'Active' GROUP BY incidentId)
SELECT o.incidentId, o.opened, MIN(r."timestamp") AS resolved,
       (epoch_us(MIN(r."timestamp")) - epoch_us(o.opened)) / 60000000.0 AS minutes_to_resolve
FROM o LEFT JOIN r ON r.incidentId = o.incidentId AND r.status = 'Resolved' AND r."timestamp" >= o.opened
GROUP BY o.incidentId, o.opened
