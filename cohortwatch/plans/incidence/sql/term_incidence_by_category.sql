WITH sizes(cohort, denom) AS {{subjects_per_cohort}},
judged AS (
    SELECT pt, cohort, subject_id, causality_coded = 'Related' AS related, aesi = 'Yes' AS special_interest,
        sae = 'Yes' AS serious, outcome = 'Fatal' AS fatal, discontinuation = 'yes' AS discontinued
    FROM {{cohort_records}} WHERE pt IS NOT NULL
), found AS (
    SELECT [category, pt] AS item, cohort, subject_id
    FROM (UNPIVOT judged ON related, special_interest, serious, fatal, discontinued INTO NAME category VALUE belongs)
    WHERE belongs
), items AS (SELECT DISTINCT item FROM found)
SELECT item[1] AS category, item[2] AS pt, * EXCLUDE (item), 100 * n_subjects / denom AS "percent"
FROM {{incidence_grid}}
