SELECT pt, count(DISTINCT [subject_id]) AS n_subjects FROM {{cohort_records}} WHERE pt IS NOT NULL GROUP BY pt
