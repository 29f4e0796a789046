-- Mean GPS speed per vehicle type over every row; null type is its own group.
SELECT vehicle_type, CAST(AVG(speed) AS DOUBLE) AS avg_speed
FROM gps_data
GROUP BY vehicle_type
