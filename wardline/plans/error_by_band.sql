-- Test error per 100-hour band of actual hours.
WITH p AS (SELECT DISTINCT * FROM predictions)
SELECT run_id, CAST(floor(actual_hours / 100) AS BIGINT) AS band, floor(actual_hours / 100) * 100.0 AS band_start,
       count(*) AS n, avg(predicted_hours) AS mean_predicted, avg(actual_hours) AS mean_actual,
       avg(abs(predicted_hours - actual_hours)) AS mae
FROM p WHERE split = 'test' AND predicted_hours IS NOT NULL GROUP BY run_id, band, band_start
