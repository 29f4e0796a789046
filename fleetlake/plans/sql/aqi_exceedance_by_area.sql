-- Per UTC day and 0.1-degree cell: positioned weather readings, readings with AQI above
-- 100 (NaN never counts), hours holding at least one such reading, and the highest AQI.
WITH p AS (
  SELECT *, CASE WHEN json_valid(location) AND json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_type(location, '$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(location ->> '$[0]' AS DOUBLE) END AS lat,
            CASE WHEN json_valid(location) AND json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_type(location, '$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(location ->> '$[1]' AS DOUBLE) END AS lon
  FROM weather_data WHERE "timestamp" IS NOT NULL
),
h AS (
  SELECT CAST("timestamp" AS DATE) AS day, CAST(floor(lat * 10) AS BIGINT) AS cell_lat,
         CAST(floor(lon * 10) AS BIGINT) AS cell_lon, hour("timestamp") AS h, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE NOT isnan(AQI) AND AQI > 100) AS over,
         MAX(AQI) FILTER (WHERE NOT isnan(AQI)) AS m
  FROM p WHERE lat IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
SELECT day, cell_lat, cell_lon, CAST(SUM(n) AS BIGINT) AS readings, CAST(SUM(over) AS BIGINT) AS unhealthy_readings,
       COUNT(*) FILTER (WHERE over > 0) AS unhealthy_hours, MAX(m) AS max_aqi
FROM h
GROUP BY 1, 2, 3
