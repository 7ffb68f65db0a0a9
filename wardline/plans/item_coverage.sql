-- Per item: rows, usable rows, stays and value range.
WITH tagged AS (
  SELECT DISTINCT ON (source, row_id) * FROM (
    SELECT 'chart' AS source, row_id, subject_id, hadm_id, charttime, itemid, value FROM chartevents
    UNION ALL
    SELECT 'lab' AS source, row_id, subject_id, hadm_id, charttime, itemid, value FROM labevents))
SELECT itemid, count(*) AS n_rows, count(v) AS n_usable,
       count(DISTINCT CASE WHEN subject_id IS NOT NULL AND hadm_id IS NOT NULL THEN (subject_id, hadm_id) END) AS n_stays,
       min(v) AS min_value, max(v) AS max_value
FROM (SELECT *, CASE WHEN regexp_full_match(replace(replace(value, '%', ''), ',', ''), '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*') AND isfinite(TRY_CAST(trim(replace(replace(value, '%', ''), ',', ''), E' \t') AS DOUBLE)) THEN TRY_CAST(trim(replace(replace(value, '%', ''), ',', ''), E' \t') AS DOUBLE) END AS v FROM tagged WHERE itemid IS NOT NULL) GROUP BY itemid
