-- Per device and feed: readings, latest event time and seconds behind the fleet's newest reading.
WITH u AS (
  SELECT deviceId, "timestamp", 'vehicle_data' AS feed FROM vehicle_data
  UNION ALL SELECT deviceId, "timestamp", 'gps_data' FROM gps_data
  UNION ALL SELECT deviceId, "timestamp", 'traffic_data' FROM traffic_data
  UNION ALL SELECT deviceId, "timestamp", 'weather_data' FROM weather_data
  UNION ALL SELECT deviceId, "timestamp", 'emergency_data' FROM emergency_data),
k AS (SELECT * FROM u WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT deviceId, feed, COUNT(*) AS readings, MAX("timestamp") AS last_event,
       (epoch_us((SELECT MAX("timestamp") FROM k)) - epoch_us(MAX("timestamp"))) / 1000000.0 AS lag_seconds
FROM k GROUP BY deviceId, feed
