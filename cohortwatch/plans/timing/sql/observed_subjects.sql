-- The subjects with a cohort and a time under observation.
SELECT subject_id, cohort, first_dose_date, last_contact_date, last_contact_date - first_dose_date + 1 AS n_days
FROM {{pooled_subjects}}
WHERE cohort IS NOT NULL AND first_dose_date <= last_contact_date
