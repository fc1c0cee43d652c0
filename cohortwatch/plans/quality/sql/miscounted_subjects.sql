WITH records AS (
    SELECT *, count(DISTINCT pt IS NULL) OVER (PARTITION BY subject_id, cohort) = 2 AS mixed FROM {{cohort_records}}
)
SELECT subject_id, count(DISTINCT cohort) AS n_cohorts, string_agg(DISTINCT cohort, ',' ORDER BY cohort) AS cohorts,
    bool_or(mixed) AS loses_any_ae, count(pt) AS n_events
FROM records
GROUP BY subject_id
HAVING n_cohorts > 1 OR loses_any_ae
