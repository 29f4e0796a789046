-- Waypoints 1..n on the straight line (in degrees) from origin to destination.
WITH j AS (SELECT *, COALESCE(n_steps, 250) AS n FROM journeys
           WHERE dest_lat IS NOT NULL AND dest_lon IS NOT NULL AND COALESCE(n_steps, 250) >= 1)
SELECT journey_id, CAST(i AS INTEGER) AS step,
       origin_lat + (dest_lat - origin_lat) * i / n AS lat,
       origin_lon + (dest_lon - origin_lon) * i / n AS lon
FROM j, generate_series(1, n) AS g(i)
