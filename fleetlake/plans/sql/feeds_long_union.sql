-- The five feeds stacked by column name, tagged with the feed.
SELECT feed, id, deviceId, "timestamp", location, speed, direction, make, model, year, fueltype,
       vehicle_type, cameraId, snapshot, temperature, weather_condition, windSpeed, humidity,
       precipitation, AQI, incidentId, type, status
FROM (SELECT 'vehicle_data' AS feed, * FROM vehicle_data
      UNION ALL BY NAME SELECT 'gps_data' AS feed, * FROM gps_data
      UNION ALL BY NAME SELECT 'traffic_data' AS feed, * FROM traffic_data
      UNION ALL BY NAME SELECT 'weather_data' AS feed, * FROM weather_data
      UNION ALL BY NAME SELECT 'emergency_data' AS feed, * FROM emergency_data)
