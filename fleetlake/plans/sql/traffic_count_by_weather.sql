-- Weather-traffic pairs at equal event time per weather condition.
SELECT w.weather_condition, COUNT(*) AS incident_count
FROM weather_data w JOIN traffic_data t ON w."timestamp" = t."timestamp"
GROUP BY w.weather_condition
