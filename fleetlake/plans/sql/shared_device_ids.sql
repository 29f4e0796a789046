-- Steps between consecutive positions that 300 km/h can't cover, per device id.
WITH r AS (SELECT DISTINCT * FROM vehicle_data WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
p AS (SELECT deviceId, "timestamp" AS t, id, location, CASE WHEN json_valid(location) AND json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_type(location, '$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(location ->> '$[0]' AS DOUBLE) END AS lat,
             CASE WHEN json_valid(location) AND json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_type(location, '$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(location ->> '$[1]' AS DOUBLE) END AS lon FROM r),
s AS (SELECT *, LAG(lat) OVER w AS plat, LAG(lon) OVER w AS plon, LAG(t) OVER w AS pt
      FROM p WHERE lat IS NOT NULL
      WINDOW w AS (PARTITION BY deviceId ORDER BY t, id NULLS FIRST, location NULLS FIRST)),
d AS (SELECT *, 2 * 6371.0 * asin(sqrt(pow(sin(radians(lat - plat) / 2), 2)
             + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2)))
             > 300.0 * (epoch_us(t) - epoch_us(pt)) / 3.6e9 AS jump FROM s)
SELECT deviceId, COUNT(*) AS readings, COUNT(*) FILTER (jump) AS jumps, MIN(t) FILTER (jump) AS first_jump
FROM d GROUP BY deviceId
