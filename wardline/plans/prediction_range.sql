-- Ends of the ideal-fit line of each run's test scatter.
WITH p AS (SELECT DISTINCT * FROM predictions)
SELECT run_id, least(min(actual_hours), min(predicted_hours), 0) AS lo_both,
       greatest(max(actual_hours), max(predicted_hours)) AS hi_both,
       min(actual_hours) AS lo_actual, max(actual_hours) AS hi_actual
FROM p WHERE split = 'test' AND predicted_hours IS NOT NULL GROUP BY run_id
