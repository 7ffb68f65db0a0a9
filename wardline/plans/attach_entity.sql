-- Admissions left-joined to patients on subject_id.
SELECT a.row_id AS adm_row_id, p.row_id AS patient_row_id, a.subject_id, a.hadm_id, a.admittime, a.dischtime, a.hospital_expire_flag, p.gender, p.dob FROM admissions a LEFT JOIN patients p ON a.subject_id = p.subject_id
