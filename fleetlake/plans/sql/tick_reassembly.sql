-- One wide row per tick; from each feed the tick's row with the least id (nulls last);
-- of re-deliveries sharing an id the greatest row, nulls lowest.
WITH k AS (
  SELECT deviceId, "timestamp" FROM vehicle_data UNION SELECT deviceId, "timestamp" FROM gps_data
  UNION SELECT deviceId, "timestamp" FROM traffic_data UNION SELECT deviceId, "timestamp" FROM weather_data
  UNION SELECT deviceId, "timestamp" FROM emergency_data),
v AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY deviceId, "timestamp" ORDER BY id NULLS LAST, location DESC NULLS LAST, speed DESC NULLS LAST, direction DESC NULLS LAST) AS rn FROM vehicle_data) WHERE rn = 1),
g AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY deviceId, "timestamp" ORDER BY id NULLS LAST, speed DESC NULLS LAST, vehicle_type DESC NULLS LAST) AS rn FROM gps_data) WHERE rn = 1),
t AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY deviceId, "timestamp" ORDER BY id NULLS LAST, location DESC NULLS LAST, cameraId DESC NULLS LAST) AS rn FROM traffic_data) WHERE rn = 1),
w AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY deviceId, "timestamp" ORDER BY id NULLS LAST, location DESC NULLS LAST, weather_condition DESC NULLS LAST, temperature DESC NULLS LAST, AQI DESC NULLS LAST) AS rn FROM weather_data) WHERE rn = 1),
e AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY deviceId, "timestamp" ORDER BY id NULLS LAST, location DESC NULLS LAST, incidentId DESC NULLS LAST, type DESC NULLS LAST, status DESC NULLS LAST) AS rn FROM emergency_data) WHERE rn = 1)
SELECT k.deviceId, k."timestamp", COALESCE(v.location, t.location, w.location, e.location) AS location,
       v.speed, v.direction, g.speed AS gps_speed, g.vehicle_type, t.cameraId,
       w.weather_condition, w.temperature, w.AQI, e.incidentId, e.type, e.status
FROM k
LEFT JOIN v ON v.deviceId = k.deviceId AND v."timestamp" = k."timestamp"
LEFT JOIN g ON g.deviceId = k.deviceId AND g."timestamp" = k."timestamp"
LEFT JOIN t ON t.deviceId = k.deviceId AND t."timestamp" = k."timestamp"
LEFT JOIN w ON w.deviceId = k.deviceId AND w."timestamp" = k."timestamp"
LEFT JOIN e ON e.deviceId = k.deviceId AND e."timestamp" = k."timestamp"
WHERE k.deviceId IS NOT NULL AND k."timestamp" IS NOT NULL
