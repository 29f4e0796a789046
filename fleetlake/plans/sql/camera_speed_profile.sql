-- Per camera: vehicle readings of the same device and exact time as each sighting,
-- faults (negative speeds) left out; pairs, mean and top speed.
SELECT t.cameraId, COUNT(*) AS pairs, AVG(v.speed) AS avg_speed, MAX(v.speed) AS max_speed
FROM traffic_data t
JOIN vehicle_data v ON t.deviceId = v.deviceId AND t."timestamp" = v."timestamp"
WHERE v.speed >= 0
GROUP BY t.cameraId
