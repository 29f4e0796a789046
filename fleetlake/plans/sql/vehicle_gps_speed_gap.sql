-- Vehicle against GPS speed for the same device and time, per GPS vehicle type.
SELECT g.vehicle_type, COUNT(*) AS pairs,
       AVG(ABS(v.speed - g.speed)) AS avg_abs_gap,
       AVG(v.speed - g.speed) AS avg_gap
FROM vehicle_data v
JOIN gps_data g ON v.deviceId = g.deviceId AND v."timestamp" = g."timestamp"
WHERE v.speed >= 0 AND g.speed >= 0
GROUP BY g.vehicle_type
