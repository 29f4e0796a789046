-- Cameras with at least 1% of the sightings of non-null cameras, with their exact count.
SELECT cameraId, CAST(COUNT(*) AS DOUBLE) AS sightings_estimate
FROM traffic_data WHERE cameraId IS NOT NULL
GROUP BY cameraId
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM traffic_data WHERE cameraId IS NOT NULL)
