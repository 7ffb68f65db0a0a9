-- Per run: the test error report.
WITH p AS (SELECT DISTINCT * FROM predictions)
SELECT run_id, count(*) AS n, avg(abs(predicted_hours - actual_hours)) AS mae,
       avg((predicted_hours - actual_hours) ^ 2) AS mse, sqrt(avg((predicted_hours - actual_hours) ^ 2)) AS rmse,
       CASE WHEN var_pop(actual_hours) * count(*) <> 0
            THEN 1 - sum((predicted_hours - actual_hours) ^ 2) / (var_pop(actual_hours) * count(*))
            WHEN max(abs(predicted_hours - actual_hours)) = 0 THEN 1.0 ELSE 0.0 END AS r2,
       least(min(actual_hours), min(predicted_hours), 0) AS line_lo, greatest(max(actual_hours), max(predicted_hours)) AS line_hi
FROM p WHERE split = 'test' AND predicted_hours IS NOT NULL GROUP BY run_id
