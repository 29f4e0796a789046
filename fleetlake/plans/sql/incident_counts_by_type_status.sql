-- Reports and distinct incidents per type and status.
SELECT type, status, COUNT(*) AS reports, COUNT(DISTINCT incidentId) AS incidents
FROM emergency_data
GROUP BY type, status
