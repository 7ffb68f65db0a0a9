-- Each stay's end: dischtime of its lowest-row_id admission row.
SELECT hadm_id, arg_min_null(dischtime, row_id) AS dischtime FROM admissions WHERE hadm_id IS NOT NULL GROUP BY hadm_id
