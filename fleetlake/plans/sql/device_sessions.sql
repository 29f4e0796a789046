-- Sessions per device, split where a reading follows the previous one by more than 1800 s.
WITH r AS (SELECT deviceId, "timestamp" AS ts FROM vehicle_data WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
l AS (SELECT *, CASE WHEN LAG(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(LAG(ts) OVER w) > 1800000000
                     THEN 1 ELSE 0 END AS new_session
      FROM r WINDOW w AS (PARTITION BY deviceId ORDER BY ts)),
s AS (SELECT *, SUM(new_session) OVER (PARTITION BY deviceId ORDER BY ts, new_session DESC ROWS UNBOUNDED PRECEDING) AS sid FROM l)
SELECT deviceId, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS readings
FROM s GROUP BY deviceId, sid
