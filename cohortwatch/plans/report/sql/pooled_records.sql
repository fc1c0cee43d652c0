-- Every record with its cohort and label, placebo rows pooled.
SELECT *,
    lower(treatment_assignment) IS NOT DISTINCT FROM 'placebo' AS pooled,
    CASE WHEN pooled THEN '0' ELSE group_number::VARCHAR END AS cohort,
    CASE WHEN pooled THEN 'Placebo' ELSE group_label END AS label
FROM ae_records
