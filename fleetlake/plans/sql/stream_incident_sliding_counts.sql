-- One-hour windows sliding by 15 minutes: reports and Active reports per type (all rows on time).
WITH r AS (
  SELECT type, status, CAST(floor(epoch_us("timestamp") / 900000000) AS BIGINT) AS q
  FROM emergency_data WHERE "timestamp" IS NOT NULL),
w AS (SELECT type, status, q - k AS s FROM r, range(0, 4) AS t(k))
SELECT make_timestamp(s * 900000000)::TIMESTAMPTZ AS window_start,
       make_timestamp(s * 900000000 + 3600000000)::TIMESTAMPTZ AS window_end,
       type, COUNT(*) AS reports, COUNT(*) FILTER (WHERE status = 'Active') AS active_reports
FROM w GROUP BY s, type
