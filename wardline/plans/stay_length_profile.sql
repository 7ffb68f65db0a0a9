-- Per stay id: recorded length in hours and chart and lab row counts.
WITH first AS (
  SELECT hadm_id, arg_min(subject_id, row_id) AS subject_id, arg_min_null(admittime, row_id) AS admittime,
         arg_min_null(dischtime, row_id) AS dischtime
  FROM admissions WHERE hadm_id IS NOT NULL GROUP BY hadm_id),
ch AS (SELECT hadm_id, count(DISTINCT row_id) AS n FROM chartevents WHERE hadm_id IS NOT NULL GROUP BY hadm_id),
lb AS (SELECT hadm_id, count(DISTINCT row_id) AS n FROM labevents WHERE hadm_id IS NOT NULL GROUP BY hadm_id)
SELECT f.hadm_id, f.subject_id, (epoch_us(f.dischtime) - epoch_us(f.admittime)) / 3600e6 AS los_hours,
       coalesce(ch.n, 0) AS n_chart, coalesce(lb.n, 0) AS n_lab
FROM first f LEFT JOIN ch USING (hadm_id) LEFT JOIN lb USING (hadm_id)
