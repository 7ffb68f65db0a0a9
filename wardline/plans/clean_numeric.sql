-- Raw measurement text and its cleaned number.
WITH tagged AS (
  SELECT DISTINCT ON (source, row_id) * FROM (
    SELECT 'chart' AS source, row_id, subject_id, hadm_id, charttime, itemid, value FROM chartevents
    UNION ALL
    SELECT 'lab' AS source, row_id, subject_id, hadm_id, charttime, itemid, value FROM labevents))
SELECT source, row_id, value, CASE WHEN regexp_full_match(replace(replace(value, '%', ''), ',', ''), '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*') AND isfinite(TRY_CAST(trim(replace(replace(value, '%', ''), ',', ''), E' \t') AS DOUBLE)) THEN TRY_CAST(trim(replace(replace(value, '%', ''), ',', ''), E' \t') AS DOUBLE) END AS value_num FROM tagged
