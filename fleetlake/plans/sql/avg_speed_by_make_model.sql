-- Readings, mean and top speed per make and model; negative speeds are faults.
SELECT make, model, COUNT(*) AS readings,
       AVG(CASE WHEN speed >= 0 THEN speed END) AS avg_speed,
       MAX(CASE WHEN speed >= 0 THEN speed END) AS max_speed
FROM vehicle_data
GROUP BY make, model
