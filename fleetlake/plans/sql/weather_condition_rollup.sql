-- Readings per UTC day and condition, per day, and in total.
SELECT day, weather_condition,
       CASE GROUPING(day, weather_condition) WHEN 0 THEN 'condition' WHEN 1 THEN 'day' ELSE 'all' END AS level,
       COUNT(*) AS readings
FROM (SELECT CAST("timestamp" AS DATE) AS day, weather_condition FROM weather_data)
GROUP BY ROLLUP (day, weather_condition)
