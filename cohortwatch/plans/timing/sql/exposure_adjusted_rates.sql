WITH roster AS (SELECT *, sum(n_days) OVER (PARTITION BY cohort) AS cohort_days FROM {{observed_subjects}}),
affected AS (
    SELECT pt, cohort, cohort_days, subject_id, n_days, min(start_date - first_dose_date + 1) AS days_to_onset
    FROM roster JOIN ae_records USING (subject_id)
    WHERE pt IS NOT NULL AND start_date BETWEEN first_dose_date AND last_contact_date
    GROUP BY ALL
)
SELECT pt, cohort, count(*) AS n_subjects, (cohort_days - sum(n_days) + sum(days_to_onset))::BIGINT AS days_at_risk,
    36525 * n_subjects / days_at_risk AS rate
FROM affected
GROUP BY pt, cohort, cohort_days
