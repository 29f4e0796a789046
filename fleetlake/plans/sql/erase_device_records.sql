-- Rows of device dev-0000001 and all other rows per feed.
WITH r AS (
  SELECT 'vehicle_data' AS feed, deviceId FROM vehicle_data UNION ALL SELECT 'gps_data', deviceId FROM gps_data
  UNION ALL SELECT 'traffic_data', deviceId FROM traffic_data UNION ALL SELECT 'weather_data', deviceId FROM weather_data
  UNION ALL SELECT 'emergency_data', deviceId FROM emergency_data)
SELECT feed, COUNT(*) FILTER (deviceId IS NOT DISTINCT FROM 'dev-0000001') AS rows_erased,
       COUNT(*) FILTER (deviceId IS DISTINCT FROM 'dev-0000001') AS rows_kept
FROM r GROUP BY feed
