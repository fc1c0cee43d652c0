SELECT row_id, study_id, subject_id, pt, start_date, count(DISTINCT [subject_id]) OVER (PARTITION BY pt) AS n_subjects
FROM ae_records
WHERE pt IS NOT NULL
QUALIFY n_subjects >= 2
