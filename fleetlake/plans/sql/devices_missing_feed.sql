-- Vehicle-reporting devices never seen in one of the other four feeds.
WITH v AS (SELECT DISTINCT deviceId FROM vehicle_data WHERE deviceId IS NOT NULL)
SELECT deviceId, 'gps_data' AS missing_feed FROM v WHERE deviceId NOT IN (SELECT deviceId FROM gps_data WHERE deviceId IS NOT NULL)
UNION ALL SELECT deviceId, 'traffic_data' FROM v WHERE deviceId NOT IN (SELECT deviceId FROM traffic_data WHERE deviceId IS NOT NULL)
UNION ALL SELECT deviceId, 'weather_data' FROM v WHERE deviceId NOT IN (SELECT deviceId FROM weather_data WHERE deviceId IS NOT NULL)
UNION ALL SELECT deviceId, 'emergency_data' FROM v WHERE deviceId NOT IN (SELECT deviceId FROM emergency_data WHERE deviceId IS NOT NULL)
