-- Active reports whose location text contains the default fragment.
SELECT id, deviceId, incidentId, type, location, "timestamp", status
FROM emergency_data
WHERE contains(location, '32.7157') AND status = 'Active'
