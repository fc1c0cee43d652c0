-- The roster with each subject's cohort, which may be null.
SELECT *,
    lower(treatment_assignment) IS NOT DISTINCT FROM 'placebo' AS placebo,
    CASE WHEN placebo THEN '0' ELSE group_number::VARCHAR END AS cohort
FROM subjects
