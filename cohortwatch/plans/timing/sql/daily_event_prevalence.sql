WITH subject_days AS (
    SELECT *, unnest(generate_series(1, n_days))::INT AS study_day FROM {{observed_subjects}}
)
SELECT cohort, study_day, count(DISTINCT subject_days.subject_id) AS n_observed,
    count(DISTINCT ae_records.subject_id) AS n_affected
FROM subject_days
LEFT JOIN ae_records ON ae_records.subject_id = subject_days.subject_id AND pt IS NOT NULL
    AND start_date <= first_dose_date + study_day - 1
    AND greatest(start_date, coalesce(end_date, 'infinity'::DATE)) >= first_dose_date + study_day - 1
GROUP BY cohort, study_day
