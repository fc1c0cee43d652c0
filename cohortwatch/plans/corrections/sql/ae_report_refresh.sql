WITH merged AS (
    SELECT *, CASE WHEN lower(treatment_assignment) = 'placebo' THEN '0' ELSE group_number::VARCHAR END AS cohort
    FROM {{ae_changes_merge}}
    WHERE cohort IS NOT NULL
), common AS (
    SELECT study_id, pt FROM merged GROUP BY ALL HAVING count(DISTINCT [subject_id]) >= 2
), sizes AS (
    SELECT study_id, cohort, count(DISTINCT [subject_id]) AS cohort_subjects, count(pt) AS cohort_events
    FROM merged GROUP BY ALL
)
SELECT study_id, pt, cohort, count(DISTINCT [subject_id]) AS n_subjects, count(*) AS n_events, cohort_subjects,
    cohort_events
FROM merged JOIN common USING (study_id, pt) JOIN sizes USING (study_id, cohort)
GROUP BY ALL
