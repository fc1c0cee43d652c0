WITH lenient AS (
    SELECT subject_id, cohort,
        count(pt) > 0 AS any_ae,
        count(*) FILTER (lower(trim(causality_coded, ' ')) = 'related') > 0 AS any_ar,
        count(*) FILTER (lower(trim(aesi, ' ')) = 'yes') > 0 AS any_aesi,
        count(*) FILTER (lower(trim(sae, ' ')) = 'yes') > 0 AS any_sae,
        count(*) FILTER (lower(trim(outcome, ' ')) = 'fatal') > 0 AS any_death,
        count(*) FILTER (lower(trim(discontinuation, ' ')) = 'yes') > 0 AS any_discontinuation
    FROM {{cohort_records}} GROUP BY subject_id, cohort
), answers AS (
    SELECT * FROM (UNPIVOT {{subject_flags}} ON COLUMNS('^any_') INTO NAME flag VALUE by_default)
    UNION ALL BY NAME
    SELECT * FROM (UNPIVOT lenient ON COLUMNS('^any_') INTO NAME flag VALUE by_custom)
)
SELECT flag, coalesce(answers.cohort, 'All') AS cohort,
    count(*) FILTER (by_default) AS n_default, count(*) FILTER (by_custom) AS n_custom, count(by_default) AS denom
FROM answers
GROUP BY flag, ROLLUP (answers.cohort)
