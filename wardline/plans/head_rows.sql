-- Chart rows up to the millionth smallest row_id, copies counted.
SELECT row_id, subject_id, hadm_id, charttime, storetime, itemid, value, valueuom FROM chartevents WHERE (SELECT count(*) FROM chartevents) <= 1000000 OR row_id <= (SELECT row_id FROM chartevents ORDER BY row_id LIMIT 1 OFFSET 999999)
