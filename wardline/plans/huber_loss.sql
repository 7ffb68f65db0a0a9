-- Mean Huber loss and MAE per run and split.
WITH p AS (SELECT DISTINCT * FROM predictions)
SELECT run_id, split, count(*) AS n,
       avg(CASE WHEN abs(predicted_hours - actual_hours) <= 1 THEN (predicted_hours - actual_hours) ^ 2 / 2
                ELSE abs(predicted_hours - actual_hours) - 0.5 END) AS huber,
       avg(abs(predicted_hours - actual_hours)) AS mae
FROM p WHERE predicted_hours IS NOT NULL GROUP BY run_id, split
