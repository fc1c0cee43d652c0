WITH qualifying AS (
    SELECT *, count(DISTINCT subject_id) OVER (PARTITION BY study_id, cohort) AS n_subjects,
        first_value(subject_id) OVER (PARTITION BY study_id, cohort ORDER BY entered_at, row_id) AS first_subject
    FROM {{cohort_records}}
    WHERE cohort <> '0' AND subject_id IS NOT NULL AND causality_coded = 'Related'
        AND (sae = 'Yes' OR severity_label = 'Severe')
)
SELECT study_id, cohort, n_subjects, row_id AS trigger_row_id, entered_at AS triggered_at
FROM qualifying
WHERE subject_id <> first_subject
QUALIFY row_number() OVER (PARTITION BY study_id, cohort ORDER BY entered_at, row_id) = 1
