-- Every weather and traffic row pair at exactly the same event time.
SELECT w.id AS weather_id, w.deviceId AS weather_deviceId, w.location AS weather_location, w."timestamp",
       w.temperature, w.weather_condition, w.windSpeed, w.humidity, w.precipitation, w.AQI,
       t.id AS traffic_id, t.deviceId AS traffic_deviceId, t.location AS traffic_location, t.cameraId, t.snapshot
FROM weather_data w JOIN traffic_data t ON w."timestamp" = t."timestamp"
