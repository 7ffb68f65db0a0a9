-- One row per chart row id with its copy count.
SELECT row_id, any_value(subject_id) AS subject_id, any_value(hadm_id) AS hadm_id, any_value(charttime) AS charttime, any_value(itemid) AS itemid, any_value(value) AS value, count(*) AS n_copies FROM chartevents GROUP BY row_id
