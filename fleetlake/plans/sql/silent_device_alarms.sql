-- Per device the silences of more than 1800 s between its readings in any feed, and up to the fleet's newest reading.
WITH r AS (
  SELECT deviceId, "timestamp" AS ts FROM vehicle_data UNION SELECT deviceId, "timestamp" FROM gps_data
  UNION SELECT deviceId, "timestamp" FROM traffic_data UNION SELECT deviceId, "timestamp" FROM weather_data
  UNION SELECT deviceId, "timestamp" FROM emergency_data),
n AS (SELECT deviceId, ts, LEAD(ts) OVER (PARTITION BY deviceId ORDER BY ts) AS following, MAX(ts) OVER () AS newest
      FROM r WHERE deviceId IS NOT NULL AND ts IS NOT NULL)
SELECT deviceId, ts AS last_seen, ts + INTERVAL 1800 SECOND AS raised_at, following AS ended_at
FROM n WHERE epoch_us(COALESCE(following, newest)) - epoch_us(ts) > 1800000000
