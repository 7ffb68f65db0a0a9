-- Admission rows whose stay has a chart event.
SELECT row_id, subject_id, hadm_id, dischtime, hospital_expire_flag FROM admissions WHERE hadm_id IN (SELECT hadm_id FROM chartevents WHERE hadm_id IS NOT NULL)
