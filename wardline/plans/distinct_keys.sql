-- Distinct chart stay ids with row counts.
SELECT hadm_id, count(*) AS n_rows FROM chartevents WHERE hadm_id IS NOT NULL GROUP BY hadm_id
