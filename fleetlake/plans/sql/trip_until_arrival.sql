-- Rebuilt steps strictly before each trip's first arrival at its destination.
WITH s AS (SELECT DISTINCT ON (journey_id, seq) * FROM journey_steps),
b AS (
  SELECT s.journey_id, s.seq, j.origin_lat, j.origin_lon, j.dest_lat, j.dest_lon,
         make_timestamp(CAST(epoch_us(j.start_time) + 1000000 * SUM(COALESCE(s.gap_s, 0)) OVER w AS BIGINT))::TIMESTAMPTZ AS "timestamp",
         j.origin_lat + SUM(COALESCE(s.dlat, 0)) OVER w AS lat,
         j.origin_lon + SUM(COALESCE(s.dlon, 0)) OVER w AS lon
  FROM s JOIN journeys j ON j.journey_id = s.journey_id
  WINDOW w AS (PARTITION BY s.journey_id ORDER BY s.seq ROWS UNBOUNDED PRECEDING)),
a AS (
  SELECT *, dest_lat IS NOT NULL AND dest_lon IS NOT NULL
            AND (CASE WHEN dest_lat >= origin_lat THEN lat >= dest_lat ELSE lat <= dest_lat END)
            AND (CASE WHEN dest_lon >= origin_lon THEN lon >= dest_lon ELSE lon <= dest_lon END) AS arrived
  FROM b),
f AS (SELECT journey_id, MIN(seq) AS first_arrival FROM a WHERE arrived GROUP BY journey_id)
SELECT a.journey_id, a.seq, a."timestamp", a.lat, a.lon
FROM a LEFT JOIN f ON f.journey_id = a.journey_id
WHERE f.first_arrival IS NULL OR a.seq < f.first_arrival
