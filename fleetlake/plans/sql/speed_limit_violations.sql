-- Readings above the highest posted limit of their 0.01-degree cell, exact repeats once.
WITH r AS (SELECT DISTINCT * FROM vehicle_data),
p AS (SELECT *, CASE WHEN json_valid(location) AND json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_type(location, '$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(location ->> '$[0]' AS DOUBLE) END AS lat,
             CASE WHEN json_valid(location) AND json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_type(location, '$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(location ->> '$[1]' AS DOUBLE) END AS lon FROM r),
l AS (SELECT cell_lat, cell_lon, MAX(speed_limit) AS speed_limit FROM speed_limits GROUP BY ALL)
SELECT id, deviceId, "timestamp", location, speed, speed_limit
FROM p JOIN l ON floor(lat * 100) = cell_lat AND floor(lon * 100) = cell_lon
WHERE speed > speed_limit
