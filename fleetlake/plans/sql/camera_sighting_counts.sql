-- Sightings, distinct devices and first/last sighting per camera.
SELECT cameraId, COUNT(*) AS sightings, COUNT(DISTINCT deviceId) AS devices,
       MIN("timestamp") AS first_seen, MAX("timestamp") AS last_seen
FROM traffic_data GROUP BY cameraId
