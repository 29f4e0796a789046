-- Rows more than 3600 s behind the greatest event time stored before them.
WITH r AS MATERIALIZED (SELECT id, deviceId, "timestamp", ROW_NUMBER() OVER () AS pos FROM vehicle_data),
m AS (SELECT *, MAX(epoch_us("timestamp")) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_us FROM r)
SELECT id, deviceId, "timestamp", (before_us - epoch_us("timestamp")) / 1000000.0 AS behind_seconds
FROM m WHERE "timestamp" IS NOT NULL AND before_us - epoch_us("timestamp") > 3600000000
