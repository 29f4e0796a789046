-- Hourly weather per 0.1-degree cell.
WITH p AS (
  SELECT *, CASE WHEN json_valid(location) AND json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_type(location, '$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(location ->> '$[0]' AS DOUBLE) END AS lat,
            CASE WHEN json_valid(location) AND json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_type(location, '$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(location ->> '$[1]' AS DOUBLE) END AS lon
  FROM weather_data WHERE "timestamp" IS NOT NULL
)
SELECT date_trunc('hour', "timestamp") AS hour, CAST(floor(lat * 10) AS BIGINT) AS cell_lat,
       CAST(floor(lon * 10) AS BIGINT) AS cell_lon, COUNT(*) AS readings,
       AVG(temperature) FILTER (WHERE NOT isnan(temperature) AND temperature <> -999.0) AS avg_temperature,
       AVG(AQI) FILTER (WHERE NOT isnan(AQI)) AS avg_aqi,
       MAX(precipitation) AS max_precipitation
FROM p WHERE lat IS NOT NULL
GROUP BY 1, 2, 3
