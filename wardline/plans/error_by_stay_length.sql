-- Test error per 500-hour band of the stay's recorded length, per run.
WITH p AS (SELECT DISTINCT * FROM predictions),
los AS (
  SELECT hadm_id, (epoch_us(arg_min_null(dischtime, row_id)) - epoch_us(arg_min_null(admittime, row_id))) / 3600e6 AS los_hours
  FROM admissions WHERE hadm_id IS NOT NULL GROUP BY hadm_id)
SELECT run_id, CAST(floor(los_hours / 500) AS BIGINT) AS los_band, floor(los_hours / 500) * 500.0 AS los_band_start,
       count(*) AS n, avg(abs(predicted_hours - actual_hours)) AS mae, avg(actual_hours) AS mean_actual
FROM p LEFT JOIN los USING (hadm_id)
WHERE split = 'test' AND predicted_hours IS NOT NULL
GROUP BY run_id, los_band, los_band_start
