-- First five test pairs of each run.
WITH p AS (SELECT DISTINCT * FROM predictions)
SELECT run_id, CAST(rank AS INTEGER) AS rank, subject_id, hadm_id, pos, actual_hours, predicted_hours FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY subject_id, hadm_id, pos) AS rank
  FROM p WHERE split = 'test' AND predicted_hours IS NOT NULL) WHERE rank <= 5
