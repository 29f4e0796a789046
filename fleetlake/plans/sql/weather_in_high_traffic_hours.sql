-- Weather readings per condition within the busiest tenth of hours by camera sightings.
WITH h AS (SELECT date_trunc('hour', "timestamp") AS hour, COUNT(*) AS s
           FROM traffic_data WHERE "timestamp" IS NOT NULL GROUP BY 1),
r AS (SELECT s, ROW_NUMBER() OVER (ORDER BY s) AS rn, COUNT(*) OVER () AS hc FROM h),
th AS (SELECT s AS threshold FROM r WHERE rn = CAST(ceil(hc * 0.9) AS BIGINT)),
busy AS (SELECT hour FROM h, th WHERE s >= threshold)
SELECT weather_condition, COUNT(*) AS readings, COUNT(DISTINCT w.hour) AS hours
FROM (SELECT weather_condition, date_trunc('hour', "timestamp") AS hour FROM weather_data
      WHERE "timestamp" IS NOT NULL) w
JOIN busy ON w.hour = busy.hour
GROUP BY weather_condition
