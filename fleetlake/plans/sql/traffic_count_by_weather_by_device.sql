-- Same-device weather-traffic pairs per weather condition.
SELECT w.weather_condition, COUNT(*) AS incident_count
FROM weather_data w JOIN traffic_data t ON w.deviceId = t.deviceId AND w."timestamp" = t."timestamp"
GROUP BY w.weather_condition
