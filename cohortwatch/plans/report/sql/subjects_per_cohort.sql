SELECT cohort, count(DISTINCT [subject_id]) AS n_subjects FROM {{cohort_records}} GROUP BY cohort
