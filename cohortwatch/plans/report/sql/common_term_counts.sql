-- Subjects and events of each common term, in the cohorts where it occurs.
SELECT pt, cohort, count(DISTINCT [subject_id]) AS n_subjects, count(*) AS n_events
FROM {{cohort_records}}
WHERE pt IN (SELECT pt FROM {{term_subject_counts}} WHERE n_subjects >= 2)
GROUP BY pt, cohort
