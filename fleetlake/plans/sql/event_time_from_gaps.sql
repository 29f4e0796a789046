-- Each step's time: trip start plus the gaps so far, its own included.
WITH s AS (SELECT DISTINCT ON (journey_id, seq) * FROM journey_steps)
SELECT s.journey_id, s.seq,
       make_timestamp(CAST(epoch_us(j.start_time) + 1000000 * SUM(COALESCE(s.gap_s, 0)) OVER w AS BIGINT))::TIMESTAMPTZ AS "timestamp"
FROM s JOIN journeys j ON j.journey_id = s.journey_id
WINDOW w AS (PARTITION BY s.journey_id ORDER BY s.seq ROWS UNBOUNDED PRECEDING)
