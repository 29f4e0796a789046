-- Trips between 0.1-degree cells; a gap of over 1800 seconds starts a new trip.
WITH r AS (SELECT DISTINCT * FROM vehicle_data WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
p AS (SELECT deviceId, "timestamp" AS t, id, location, CASE WHEN json_valid(location) AND json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_type(location, '$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(location ->> '$[0]' AS DOUBLE) END AS lat,
             CASE WHEN json_valid(location) AND json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_type(location, '$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(location ->> '$[1]' AS DOUBLE) END AS lon FROM r),
s AS (SELECT *, LAG(lat) OVER w AS plat, LAG(lon) OVER w AS plon, LAG(t) OVER w AS pt
      FROM p WHERE lat IS NOT NULL
      WINDOW w AS (PARTITION BY deviceId ORDER BY t, id NULLS FIRST, location NULLS FIRST)),
n AS (SELECT *, SUM(CASE WHEN pt IS NULL OR epoch_us(t) - epoch_us(pt) > 1800000000 THEN 1 ELSE 0 END)
             OVER (PARTITION BY deviceId ORDER BY t, id NULLS FIRST, location NULLS FIRST ROWS UNBOUNDED PRECEDING) AS trip FROM s),
e AS (SELECT deviceId, trip, t,
             FIRST_VALUE(lat) OVER w AS lat0, FIRST_VALUE(lon) OVER w AS lon0, FIRST_VALUE(t) OVER w AS t0, lat, lon,
             ROW_NUMBER() OVER (PARTITION BY deviceId, trip ORDER BY t DESC, id DESC NULLS LAST, location DESC NULLS LAST) AS last
      FROM n WINDOW w AS (PARTITION BY deviceId, trip ORDER BY t, id NULLS FIRST, location NULLS FIRST))
SELECT CAST(floor(lat0 * 10) AS BIGINT) AS origin_cell_lat, CAST(floor(lon0 * 10) AS BIGINT) AS origin_cell_lon,
       CAST(floor(lat * 10) AS BIGINT) AS dest_cell_lat, CAST(floor(lon * 10) AS BIGINT) AS dest_cell_lon,
       COUNT(*) AS trips, AVG((epoch_us(t) - epoch_us(t0)) / 6e7) AS avg_minutes
FROM e WHERE last = 1 AND t > t0 GROUP BY ALL
