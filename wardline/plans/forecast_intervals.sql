-- Ranges around test forecasts, from the errors of the patients who calibrate.
WITH rows AS (
  SELECT *, abs(predicted_hours - actual_hours) AS e,
         CASE WHEN predicted_hours < 100 THEN 0 WHEN predicted_hours < 200 THEN 1 ELSE 2 END AS band,
         md5('42:cal:' || subject_id) < '80000000' AS calibrates
  FROM (SELECT DISTINCT * FROM predictions) WHERE split = 'test' AND predicted_hours IS NOT NULL),
ranked AS (
  SELECT run_id, band, e, row_number() OVER (PARTITION BY run_id, band ORDER BY e) AS k,
         count(*) OVER (PARTITION BY run_id, band) AS n
  FROM rows WHERE calibrates),
widths AS (SELECT run_id, band, e AS width FROM ranked WHERE k = (9 * (n + 1) + 9) // 10),
largest AS (SELECT run_id, max(e) AS largest FROM ranked GROUP BY run_id),
ranges AS (
  SELECT r.*, coalesce(width, largest) AS half_width
  FROM rows r LEFT JOIN widths USING (run_id, band) LEFT JOIN largest USING (run_id) WHERE NOT calibrates)
SELECT run_id, subject_id, hadm_id, pos, predicted_hours, half_width, predicted_hours - half_width AS lo_hours,
       predicted_hours + half_width AS hi_hours, e <= half_width AS covered
FROM ranges
