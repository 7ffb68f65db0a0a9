-- Every scored window with its error.
WITH p AS (SELECT DISTINCT * FROM predictions)
SELECT run_id, subject_id, hadm_id, pos, split, actual_hours, predicted_hours,
       predicted_hours - actual_hours AS error, abs(predicted_hours - actual_hours) AS abs_error FROM p
