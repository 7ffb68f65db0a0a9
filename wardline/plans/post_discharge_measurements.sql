-- Per stay, rows charted after the stay's end time.
WITH tagged AS (
  SELECT DISTINCT ON (source, row_id) * FROM (
    SELECT 'chart' AS source, row_id, subject_id, hadm_id, charttime, itemid, value FROM chartevents
    UNION ALL
    SELECT 'lab' AS source, row_id, subject_id, hadm_id, charttime, itemid, value FROM labevents)),
ends AS (SELECT hadm_id, arg_min_null(dischtime, row_id) AS dischtime FROM admissions WHERE hadm_id IS NOT NULL GROUP BY hadm_id)
SELECT t.subject_id, t.hadm_id, count(*) AS n_after,
       max((epoch_us(t.charttime) - epoch_us(e.dischtime)) / 3600e6) AS max_hours_after
FROM tagged t JOIN ends e ON t.hadm_id = e.hadm_id
WHERE t.subject_id IS NOT NULL AND t.charttime IS NOT NULL AND e.dischtime IS NOT NULL AND t.charttime > e.dischtime
GROUP BY t.subject_id, t.hadm_id
