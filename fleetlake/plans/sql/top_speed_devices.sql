-- The ten devices with the highest top speed, ties by device id.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY max_speed DESC, deviceId) AS INTEGER) AS rank, deviceId, max_speed
FROM (SELECT deviceId, MAX(speed) AS max_speed FROM vehicle_data
      WHERE deviceId IS NOT NULL AND speed IS NOT NULL GROUP BY deviceId)
ORDER BY rank
LIMIT 10
