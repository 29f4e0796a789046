-- For each positioned incident report the nearest camera sighting within 500 m and 300 s.
WITH r AS (
  SELECT row_number() OVER () AS n, id, incidentId, "timestamp", CASE WHEN json_valid(location) AND json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_type(location, '$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(location ->> '$[0]' AS DOUBLE) END AS lat,
         CASE WHEN json_valid(location) AND json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_type(location, '$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(location ->> '$[1]' AS DOUBLE) END AS lon
  FROM emergency_data WHERE "timestamp" IS NOT NULL
), s AS (
  SELECT DISTINCT cameraId, "timestamp" AS seen, CASE WHEN json_valid(location) AND json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_type(location, '$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(location ->> '$[0]' AS DOUBLE) END AS s_lat,
         CASE WHEN json_valid(location) AND json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_type(location, '$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(location ->> '$[1]' AS DOUBLE) END AS s_lon
  FROM traffic_data WHERE "timestamp" IS NOT NULL AND cameraId IS NOT NULL
), pairs AS (
  SELECT n, cameraId, seen, abs(epoch_us(seen) - epoch_us("timestamp")) AS apart,
         2 * 6371000.0 * asin(sqrt(pow(sin(radians(s_lat - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(s_lat)) * pow(sin(radians(s_lon - lon) / 2), 2))) AS distance_m
  FROM r JOIN s ON seen BETWEEN "timestamp" - INTERVAL 300 SECOND AND "timestamp" + INTERVAL 300 SECOND
  WHERE lat IS NOT NULL AND s_lat IS NOT NULL
), best AS (
  SELECT * FROM pairs WHERE distance_m <= 500
  QUALIFY row_number() OVER (PARTITION BY n ORDER BY distance_m, apart, seen, cameraId) = 1
)
SELECT id, incidentId, "timestamp", cameraId, seen AS sighting_timestamp, distance_m
FROM r LEFT JOIN best USING (n) WHERE lat IS NOT NULL
