-- Incident reports (type other than 'None') at the same device and time as each weather reading, per condition.
WITH t AS (SELECT deviceId, "timestamp", COUNT(*) AS reports FROM emergency_data
           WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL AND type <> 'None' GROUP BY 1, 2)
SELECT w.weather_condition, COUNT(*) AS weather_readings, CAST(COALESCE(SUM(t.reports), 0) AS BIGINT) AS incident_reports,
       COALESCE(SUM(t.reports), 0) * 1000.0 / COUNT(*) AS reports_per_1000
FROM weather_data w LEFT JOIN t ON t.deviceId = w.deviceId AND t."timestamp" = w."timestamp"
WHERE w.deviceId IS NOT NULL AND w."timestamp" IS NOT NULL
GROUP BY w.weather_condition
