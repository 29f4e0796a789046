-- Rows, all-null rows, repeated rows, null ids and times, distinct ids and time range per feed.
SELECT 'vehicle_data' AS feed, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE COALESCE(id, deviceId, CAST("timestamp" AS VARCHAR), location, CAST(speed AS VARCHAR), direction, make, model, CAST(year AS VARCHAR), fueltype) IS NULL) AS all_null_rows,
  COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM vehicle_data)) AS repeated_rows,
  COUNT(*) FILTER (WHERE id IS NULL) AS null_ids, COUNT(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamps,
  COUNT(DISTINCT id) AS distinct_ids, MIN("timestamp") AS first_timestamp, MAX("timestamp") AS last_timestamp
FROM vehicle_data
UNION ALL
SELECT 'gps_data', COUNT(*),
  COUNT(*) FILTER (WHERE COALESCE(id, deviceId, CAST("timestamp" AS VARCHAR), CAST(speed AS VARCHAR), direction, vehicle_type) IS NULL),
  COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM gps_data)),
  COUNT(*) FILTER (WHERE id IS NULL), COUNT(*) FILTER (WHERE "timestamp" IS NULL),
  COUNT(DISTINCT id), MIN("timestamp"), MAX("timestamp")
FROM gps_data
UNION ALL
SELECT 'traffic_data', COUNT(*),
  COUNT(*) FILTER (WHERE COALESCE(id, deviceId, location, cameraId, CAST("timestamp" AS VARCHAR), snapshot) IS NULL),
  COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM traffic_data)),
  COUNT(*) FILTER (WHERE id IS NULL), COUNT(*) FILTER (WHERE "timestamp" IS NULL),
  COUNT(DISTINCT id), MIN("timestamp"), MAX("timestamp")
FROM traffic_data
UNION ALL
SELECT 'weather_data', COUNT(*),
  COUNT(*) FILTER (WHERE COALESCE(id, deviceId, location, CAST("timestamp" AS VARCHAR), CAST(temperature AS VARCHAR), weather_condition, CAST(windSpeed AS VARCHAR), CAST(humidity AS VARCHAR), CAST(precipitation AS VARCHAR), CAST(AQI AS VARCHAR)) IS NULL),
  COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM weather_data)),
  COUNT(*) FILTER (WHERE id IS NULL), COUNT(*) FILTER (WHERE "timestamp" IS NULL),
  COUNT(DISTINCT id), MIN("timestamp"), MAX("timestamp")
FROM weather_data
UNION ALL
SELECT 'emergency_data', COUNT(*),
  COUNT(*) FILTER (WHERE COALESCE(id, deviceId, incidentId, type, location, CAST("timestamp" AS VARCHAR), status) IS NULL),
  COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM emergency_data)),
  COUNT(*) FILTER (WHERE id IS NULL), COUNT(*) FILTER (WHERE "timestamp" IS NULL),
  COUNT(DISTINCT id), MIN("timestamp"), MAX("timestamp")
FROM emergency_data
