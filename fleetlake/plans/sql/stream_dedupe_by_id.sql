-- First row of each non-null id in stored order (scan order of the table).
WITH r AS MATERIALIZED (SELECT *, ROW_NUMBER() OVER () AS pos FROM gps_data)
SELECT id, deviceId, "timestamp", speed, direction, vehicle_type
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY pos) AS rn FROM r WHERE id IS NOT NULL)
WHERE rn = 1
