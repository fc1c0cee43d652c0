WITH records AS (
    SELECT *, count(DISTINCT [cohort]) OVER (PARTITION BY study_id, label) AS cohorts_with_label FROM {{pooled_records}}
)
SELECT study_id, cohort, min(label) AS label,
    row_number() OVER (PARTITION BY study_id ORDER BY cohort NULLS LAST)::INT AS col_no,
    count(DISTINCT [subject_id]) AS n_subjects,
    count(pt) AS n_events,
    cohort IS NOT NULL AND count(label) = count(*) AND count(DISTINCT label) = 1
        AND max(cohorts_with_label) = 1 AS is_valid
FROM records
GROUP BY study_id, cohort
