-- Ticks present in fewer than five feeds, with the feeds missing in feed order.
WITH u AS (
  SELECT deviceId, "timestamp", 'vehicle_data' AS f FROM vehicle_data
  UNION ALL SELECT deviceId, "timestamp", 'gps_data' FROM gps_data
  UNION ALL SELECT deviceId, "timestamp", 'traffic_data' FROM traffic_data
  UNION ALL SELECT deviceId, "timestamp", 'weather_data' FROM weather_data
  UNION ALL SELECT deviceId, "timestamp", 'emergency_data' FROM emergency_data),
a AS (SELECT deviceId, "timestamp", COUNT(DISTINCT f) AS n,
             bool_or(f = 'vehicle_data') AS hv, bool_or(f = 'gps_data') AS hg, bool_or(f = 'traffic_data') AS ht,
             bool_or(f = 'weather_data') AS hw, bool_or(f = 'emergency_data') AS he
      FROM u WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY deviceId, "timestamp")
SELECT deviceId, "timestamp", CAST(n AS INTEGER) AS feeds_present,
       concat_ws(',', CASE WHEN NOT hv THEN 'vehicle_data' END, CASE WHEN NOT hg THEN 'gps_data' END,
                 CASE WHEN NOT ht THEN 'traffic_data' END, CASE WHEN NOT hw THEN 'weather_data' END,
                 CASE WHEN NOT he THEN 'emergency_data' END) AS missing
FROM a WHERE n < 5
