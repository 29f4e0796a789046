-- Reports with their device's last stop at or before them and the last braking up to that stop.
WITH v AS (SELECT DISTINCT * FROM vehicle_data WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL AND speed >= 0),
o AS (SELECT *, LAG(speed) OVER w AS prev_speed, LAG("timestamp") OVER w AS prev_ts, ROW_NUMBER() OVER w AS n
      FROM v WINDOW w AS (PARTITION BY deviceId ORDER BY "timestamp", id NULLS FIRST, speed)),
b AS (SELECT *, MAX(CASE WHEN prev_speed - speed >= 30 THEN n END) OVER (PARTITION BY deviceId ORDER BY n) AS braking FROM o),
r AS (SELECT DISTINCT * FROM emergency_data WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL AND type IS DISTINCT FROM 'None'),
s AS (SELECT r.*, (SELECT MAX(n) FROM b WHERE b.deviceId = r.deviceId AND b.speed = 0 AND b."timestamp" <= r."timestamp") AS stop FROM r)
SELECT s.id, s.incidentId, s.deviceId, s."timestamp", s.type, k."timestamp" AS braked_at, b."timestamp" AS stopped_at
FROM s JOIN b ON b.deviceId = s.deviceId AND b.n = s.stop JOIN o AS k ON k.deviceId = s.deviceId AND k.n = b.braking
WHERE epoch_us(s."timestamp") - epoch_us(k.prev_ts) <= 300000000
