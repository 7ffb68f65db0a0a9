-- Stay ids with several admission rows and which fields disagree.
SELECT hadm_id, count(*) AS n_rows, count(DISTINCT dischtime) + max(CASE WHEN dischtime IS NULL THEN 1 ELSE 0 END) > 1 AS dischtime_differs, count(DISTINCT hospital_expire_flag) + max(CASE WHEN hospital_expire_flag IS NULL THEN 1 ELSE 0 END) > 1 AS flag_differs, count(DISTINCT subject_id) + max(CASE WHEN subject_id IS NULL THEN 1 ELSE 0 END) > 1 AS subject_differs FROM admissions WHERE hadm_id IS NOT NULL GROUP BY hadm_id HAVING count(*) >= 2
