-- Readings and great-circle distance over consecutive positioned readings per device.
WITH r AS (SELECT DISTINCT * FROM vehicle_data WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
p AS (SELECT deviceId, "timestamp", id, location,
             CASE WHEN json_valid(location) AND json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_type(location, '$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(location ->> '$[0]' AS DOUBLE) END AS lat,
             CASE WHEN json_valid(location) AND json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_type(location, '$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(location ->> '$[1]' AS DOUBLE) END AS lon FROM r),
s AS (SELECT deviceId, lat, lon,
             LAG(lat) OVER w AS plat, LAG(lon) OVER w AS plon
      FROM p WHERE lat IS NOT NULL
      WINDOW w AS (PARTITION BY deviceId ORDER BY "timestamp" NULLS FIRST, id NULLS FIRST, location NULLS FIRST))
SELECT deviceId, COUNT(*) AS readings,
       COALESCE(SUM(2 * 6371.0 * asin(if(sqrt(pow(sin(radians(lat - plat) / 2), 2)
           + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2)) > 1, 1.0, sqrt(pow(sin(radians(lat - plat) / 2), 2)
           + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2))))), 0.0) AS distance_km
FROM s GROUP BY deviceId
