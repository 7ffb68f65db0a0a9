-- Chart rows (src 0) stacked on lab rows (src 1).
SELECT 0 AS src, row_id, subject_id, hadm_id, charttime, itemid, value FROM chartevents UNION ALL SELECT 1, row_id, subject_id, hadm_id, charttime, itemid, value FROM labevents
