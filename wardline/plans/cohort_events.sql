-- Chart and lab rows of cohort stays with the stay's death flag.
WITH cohort AS (
  SELECT subject_id, hadm_id, hospital_expire_flag FROM admissions
  WHERE hadm_id IN (SELECT hadm_id FROM chartevents WHERE hadm_id IS NOT NULL)),
ends AS (
  SELECT hadm_id, arg_min_null(dischtime, row_id) AS dischtime
  FROM admissions WHERE hadm_id IS NOT NULL GROUP BY hadm_id),
raw AS (
  SELECT 0 AS src, row_id, subject_id, hadm_id, charttime, itemid, value FROM chartevents
  UNION ALL
  SELECT 1 AS src, row_id, subject_id, hadm_id, charttime, itemid, value FROM labevents),
events AS (
  SELECT r.src, r.row_id, r.subject_id, r.hadm_id, r.charttime, r.itemid, r.value, c.hospital_expire_flag
  FROM raw r JOIN cohort c ON r.subject_id = c.subject_id AND r.hadm_id = c.hadm_id)
SELECT src, row_id, subject_id, hadm_id, charttime, itemid, value, hospital_expire_flag FROM events
