-- MAE, MSE, RMSE and R squared per run and split.
WITH p AS (SELECT DISTINCT * FROM predictions)
SELECT run_id, split, count(*) AS n, avg(abs(predicted_hours - actual_hours)) AS mae,
       avg((predicted_hours - actual_hours) ^ 2) AS mse, sqrt(avg((predicted_hours - actual_hours) ^ 2)) AS rmse,
       CASE WHEN var_pop(actual_hours) * count(*) <> 0
            THEN 1 - sum((predicted_hours - actual_hours) ^ 2) / (var_pop(actual_hours) * count(*))
            WHEN max(abs(predicted_hours - actual_hours)) = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM p WHERE predicted_hours IS NOT NULL GROUP BY run_id, split
