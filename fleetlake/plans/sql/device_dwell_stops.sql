-- Stops: runs of a device's consecutive positioned readings, each within 100 m of the
-- previous one, lasting at least 600 seconds; centre is the mean position.
WITH r AS (SELECT DISTINCT * FROM vehicle_data WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
p AS (SELECT deviceId, "timestamp", id, location,
             CASE WHEN json_valid(location) AND json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_type(location, '$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(location ->> '$[0]' AS DOUBLE) END AS lat,
             CASE WHEN json_valid(location) AND json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_type(location, '$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(location ->> '$[1]' AS DOUBLE) END AS lon FROM r),
s AS (SELECT deviceId, "timestamp", id, location, lat, lon,
             LAG(lat) OVER w AS plat, LAG(lon) OVER w AS plon
      FROM p WHERE lat IS NOT NULL AND isfinite(lat) AND isfinite(lon)
      WINDOW w AS (PARTITION BY deviceId ORDER BY "timestamp", id NULLS FIRST, location NULLS FIRST)),
f AS (SELECT *, CASE WHEN plat IS NOT NULL
                      AND 2 * 6371.0 * asin(if(sqrt(pow(sin(radians(lat - plat) / 2), 2)
                          + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2)) > 1, 1.0, sqrt(pow(sin(radians(lat - plat) / 2), 2)
                          + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2)))) <= 0.1
                     THEN 0 ELSE 1 END AS is_start
      FROM s),
g AS (SELECT *, SUM(is_start) OVER (PARTITION BY deviceId ORDER BY "timestamp", id NULLS FIRST, location NULLS FIRST
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM f)
SELECT deviceId, MIN("timestamp") AS stop_start, MAX("timestamp") AS stop_end,
       (epoch_us(MAX("timestamp")) - epoch_us(MIN("timestamp"))) / 1e6 AS duration_seconds,
       COUNT(*) AS readings, AVG(lat) AS centre_lat, AVG(lon) AS centre_lon
FROM g
GROUP BY deviceId, run
HAVING (epoch_us(MAX("timestamp")) - epoch_us(MIN("timestamp"))) / 1e6 >= 600
