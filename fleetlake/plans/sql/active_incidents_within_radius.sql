-- Active reports within 5 km (haversine, R = 6371 km) of (32.7157, -117.1611).
WITH p AS (
  SELECT *, CASE WHEN json_valid(location) AND json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_type(location, '$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(location ->> '$[0]' AS DOUBLE) END AS lat,
            CASE WHEN json_valid(location) AND json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_type(location, '$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(location ->> '$[1]' AS DOUBLE) END AS lon
  FROM emergency_data WHERE status = 'Active'
), d AS (
  SELECT *, 2 * 6371.0 * asin(if(sqrt(pow(sin(radians(lat - 32.7157) / 2), 2)
         + cos(radians(32.7157)) * cos(radians(lat)) * pow(sin(radians(lon - (-117.1611)) / 2), 2)) > 1, 1.0, sqrt(pow(sin(radians(lat - 32.7157) / 2), 2)
         + cos(radians(32.7157)) * cos(radians(lat)) * pow(sin(radians(lon - (-117.1611)) / 2), 2)))) AS distance_km
  FROM p WHERE lat IS NOT NULL
)
SELECT id, deviceId, incidentId, type, location, "timestamp", status, distance_km
FROM d WHERE distance_km <= 5.0
