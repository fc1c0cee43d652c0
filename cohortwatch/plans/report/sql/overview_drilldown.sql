WITH supported AS (
    SELECT cohort, subject_id, row_id,
        bool_and(pt IS NOT NULL) OVER (PARTITION BY cohort, subject_id) AS any_ae,
        causality_coded = 'Related' AS any_ar,
        aesi = 'Yes' AS any_aesi,
        sae = 'Yes' AS any_sae,
        outcome = 'Fatal' AS any_death,
        discontinuation = 'yes' AS any_discontinuation
    FROM {{cohort_records}}
)
SELECT flag, cohort, subject_id, count(*) AS n_rows, min(row_id) AS first_row_id
FROM (UNPIVOT supported ON COLUMNS('^any_') INTO NAME flag VALUE supports)
WHERE supports
GROUP BY ALL
