-- Each step's position: trip origin plus the displacements so far.
WITH s AS (SELECT DISTINCT ON (journey_id, seq) * FROM journey_steps)
SELECT s.journey_id, s.seq,
       j.origin_lat + SUM(COALESCE(s.dlat, 0)) OVER w AS lat,
       j.origin_lon + SUM(COALESCE(s.dlon, 0)) OVER w AS lon
FROM s JOIN journeys j ON j.journey_id = s.journey_id
WINDOW w AS (PARTITION BY s.journey_id ORDER BY s.seq ROWS UNBOUNDED PRECEDING)
