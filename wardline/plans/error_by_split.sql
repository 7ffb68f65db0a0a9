-- Per run: train and test MAE and their gap.
WITH p AS (SELECT DISTINCT * FROM predictions)
SELECT *, test_mae - train_mae AS gap FROM (SELECT run_id, count(*) FILTER (WHERE split = 'train') AS n_train, count(*) FILTER (WHERE split = 'test') AS n_test,
       avg(abs(predicted_hours - actual_hours)) FILTER (WHERE split = 'train') AS train_mae,
       avg(abs(predicted_hours - actual_hours)) FILTER (WHERE split = 'test') AS test_mae
FROM p WHERE predicted_hours IS NOT NULL GROUP BY run_id)
