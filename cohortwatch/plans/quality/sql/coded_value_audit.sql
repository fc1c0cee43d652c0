WITH answers AS (
    SELECT study_id, subject_id,
        unnest(['causality_coded', 'aesi', 'sae', 'outcome', 'discontinuation', 'treatment_assignment']) AS column_name,
        unnest([causality_coded, aesi, sae, outcome, discontinuation, treatment_assignment]) AS raw_value,
        unnest(['Related', 'Yes', 'Yes', 'Fatal', 'yes', 'placebo']) AS wanted
    FROM ae_records
)
SELECT column_name, raw_value,
    count(*) AS n_rows, count(DISTINCT [subject_id]) AS n_subjects, count(DISTINCT study_id) AS n_studies,
    CASE WHEN raw_value = wanted OR (column_name = 'treatment_assignment' AND lower(raw_value) = wanted) THEN 'counted'
         WHEN lower(trim(raw_value, ' ')) = lower(wanted) THEN 'near_miss'
         ELSE 'other' END AS verdict
FROM answers
GROUP BY column_name, raw_value, wanted
