-- Weather and traffic rows of the same device and exact event time (all rows on time).
SELECT w.deviceId, w.id AS weather_id, w.location AS weather_location, w."timestamp",
       w.temperature, w.weather_condition, w.windSpeed, w.humidity, w.precipitation, w.AQI,
       t.id AS traffic_id, t.location AS traffic_location, t.cameraId, t.snapshot
FROM weather_data w JOIN traffic_data t ON w.deviceId = t.deviceId AND w."timestamp" = t."timestamp"
