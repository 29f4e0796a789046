-- Per trip: steps compared with the waypoint of the same number, largest and mean deviation in km.
WITH s AS (SELECT DISTINCT ON (journey_id, seq) * FROM journey_steps),
b AS (
  SELECT s.journey_id, s.seq, j.origin_lat, j.origin_lon, j.dest_lat, j.dest_lon, COALESCE(j.n_steps, 250) AS n,
         j.origin_lat + SUM(COALESCE(s.dlat, 0)) OVER w AS lat,
         j.origin_lon + SUM(COALESCE(s.dlon, 0)) OVER w AS lon
  FROM s JOIN journeys j ON j.journey_id = s.journey_id
  WINDOW w AS (PARTITION BY s.journey_id ORDER BY s.seq ROWS UNBOUNDED PRECEDING)),
c AS (
  SELECT journey_id, lat, lon,
         origin_lat + (dest_lat - origin_lat) * seq / n AS wlat,
         origin_lon + (dest_lon - origin_lon) * seq / n AS wlon
  FROM b WHERE dest_lat IS NOT NULL AND dest_lon IS NOT NULL AND seq >= 1 AND seq <= n),
d AS (
  SELECT journey_id, 2 * 6371.0 * asin(if(sqrt(pow(sin(radians(wlat - lat) / 2), 2)
         + cos(radians(lat)) * cos(radians(wlat)) * pow(sin(radians(wlon - lon) / 2), 2)) > 1, 1.0, sqrt(pow(sin(radians(wlat - lat) / 2), 2)
         + cos(radians(lat)) * cos(radians(wlat)) * pow(sin(radians(wlon - lon) / 2), 2)))) AS dev
  FROM c)
SELECT journey_id, COUNT(*) AS steps_compared, MAX(dev) AS max_deviation_km, AVG(dev) AS mean_deviation_km
FROM d GROUP BY journey_id
