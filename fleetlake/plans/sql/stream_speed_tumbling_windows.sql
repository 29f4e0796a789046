-- Five-minute event-time windows of GPS readings and mean speed per vehicle type (all rows on time).
SELECT make_timestamp(CAST(floor(epoch_us("timestamp") / 300000000) * 300000000 AS BIGINT))::TIMESTAMPTZ AS window_start,
       make_timestamp(CAST(floor(epoch_us("timestamp") / 300000000) * 300000000 + 300000000 AS BIGINT))::TIMESTAMPTZ AS window_end,
       vehicle_type, COUNT(*) AS readings, AVG(speed) AS avg_speed
FROM gps_data WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2, 3
