-- Each vehicle reading with the same device's latest weather reading in the ten minutes up to it;
-- re-deliveries sharing time and id are told apart by their values, greatest first.
WITH v AS MATERIALIZED (SELECT id, deviceId, "timestamp", ROW_NUMBER() OVER () AS rid FROM vehicle_data
           WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
c AS (SELECT v.rid, w."timestamp" AS wt, w.weather_condition, w.temperature,
             ROW_NUMBER() OVER (PARTITION BY v.rid ORDER BY w."timestamp" DESC, w.id DESC NULLS LAST,
               w.weather_condition DESC NULLS LAST, w.temperature DESC NULLS LAST) AS rn
      FROM v JOIN weather_data w ON w.deviceId = v.deviceId
       AND w."timestamp" <= v."timestamp" AND w."timestamp" >= v."timestamp" - INTERVAL 600 SECOND)
SELECT v.id, v.deviceId, v."timestamp", c.wt AS weather_timestamp, c.weather_condition, c.temperature
FROM v LEFT JOIN c ON c.rid = v.rid AND c.rn = 1
