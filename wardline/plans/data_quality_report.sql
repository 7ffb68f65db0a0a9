-- Rows per source by the first reason they miss the training data.
WITH tagged AS (
  SELECT DISTINCT ON (source, row_id) * FROM (
    SELECT 'chart' AS source, row_id, subject_id, hadm_id, charttime, itemid, value FROM chartevents
    UNION ALL
    SELECT 'lab' AS source, row_id, subject_id, hadm_id, charttime, itemid, value FROM labevents)),
cst AS (SELECT subject_id, hadm_id, max(CASE WHEN hospital_expire_flag IS NOT NULL THEN 1 ELSE 0 END) AS has_flag
        FROM admissions WHERE hadm_id IN (SELECT hadm_id FROM chartevents WHERE hadm_id IS NOT NULL)
        GROUP BY subject_id, hadm_id)
SELECT source, reason, count(*) AS n_rows FROM (
  SELECT t.source, CASE
    WHEN t.subject_id IS NULL OR t.hadm_id IS NULL OR t.charttime IS NULL OR t.itemid IS NULL THEN 'null_key'
    WHEN c.has_flag IS NULL THEN 'no_cohort_stay'
    WHEN c.has_flag = 0 THEN 'null_flag'
    WHEN CASE WHEN regexp_full_match(replace(replace(t.value, '%', ''), ',', ''), '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*') AND isfinite(TRY_CAST(trim(replace(replace(t.value, '%', ''), ',', ''), E' \t') AS DOUBLE)) THEN TRY_CAST(trim(replace(replace(t.value, '%', ''), ',', ''), E' \t') AS DOUBLE) END IS NULL THEN 'unusable_value'
    ELSE 'kept' END AS reason
  FROM tagged t LEFT JOIN cst c ON t.subject_id = c.subject_id AND t.hadm_id = c.hadm_id)
GROUP BY source, reason
