-- Mean vehicle speed per weather condition of the same device's tick.
SELECT w.weather_condition, COUNT(*) AS pairs, AVG(v.speed) AS avg_speed
FROM vehicle_data v
JOIN weather_data w ON v.deviceId = w.deviceId AND v."timestamp" = w."timestamp"
WHERE v.speed >= 0
GROUP BY w.weather_condition
