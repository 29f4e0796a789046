-- Per device and UTC day: readings, valid-speed mean and top, first and last reading.
SELECT deviceId, CAST("timestamp" AS DATE) AS day, COUNT(*) AS readings,
       AVG(CASE WHEN speed >= 0 THEN speed END) AS avg_speed,
       MAX(CASE WHEN speed >= 0 THEN speed END) AS max_speed,
       MIN("timestamp") AS first_seen, MAX("timestamp") AS last_seen
FROM vehicle_data
WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY deviceId, CAST("timestamp" AS DATE)
