-- GPS readings ranked by speed within vehicle type, ties sharing a rank, up to rank 3.
SELECT vehicle_type, id, deviceId, "timestamp", speed, rank
FROM (SELECT *, CAST(RANK() OVER (PARTITION BY vehicle_type ORDER BY speed DESC) AS INTEGER) AS rank
      FROM gps_data WHERE speed IS NOT NULL)
WHERE rank <= 3
