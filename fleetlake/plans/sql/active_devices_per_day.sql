-- Distinct devices and readings per UTC day across the five feeds.
WITH u AS (
  SELECT deviceId, "timestamp" FROM vehicle_data UNION ALL SELECT deviceId, "timestamp" FROM gps_data
  UNION ALL SELECT deviceId, "timestamp" FROM traffic_data UNION ALL SELECT deviceId, "timestamp" FROM weather_data
  UNION ALL SELECT deviceId, "timestamp" FROM emergency_data)
SELECT CAST("timestamp" AS DATE) AS day, COUNT(DISTINCT deviceId) AS devices, COUNT(*) AS readings
FROM u WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1
