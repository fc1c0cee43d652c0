-- Tables 1 to 3 in long form for each report, over the enclosing query's reported(report, ...).
WITH cohorts AS (
    SELECT report, cohort, min(label) AS label, count(DISTINCT [subject_id]) AS subjects, count(pt) AS events
    FROM reported GROUP BY ALL
), common AS (
    SELECT report, pt FROM reported WHERE pt IS NOT NULL GROUP BY ALL HAVING count(DISTINCT [subject_id]) >= 2
), found AS (
    SELECT report, pt, cohort, count(DISTINCT [subject_id]) AS n_subjects, count(*) AS n_events
    FROM reported GROUP BY ALL
), terms AS (
    SELECT * FROM common JOIN cohorts USING (report) LEFT JOIN found USING (report, pt, cohort)
), flagged AS (
    SELECT report, cohort,
        sum(any_ae::INT) AS "Any AE",
        sum(any_ar::INT) AS "Any AR",
        sum(any_aesi::INT) AS "Any AESI",
        sum(any_sae::INT) AS "Any SAE",
        sum(any_death::INT) AS "Any AE leading to death",
        sum(any_discontinuation::INT) AS "Any AE leading to discontinuation"
    FROM {{flags_by_report}} GROUP BY ALL
), by_cohort AS (
    SELECT report, 1 AS table_no, item, false AS is_total, cohort, label, n, subjects AS denom
    FROM (UNPIVOT flagged ON COLUMNS('^Any') INTO NAME item VALUE n) JOIN cohorts USING (report, cohort)
    UNION ALL SELECT report, 1, 'Number of subjects', true, cohort, label, subjects, subjects FROM cohorts
    UNION ALL SELECT report, 2, 'Number of subjects', true, cohort, label, subjects, subjects FROM cohorts
    UNION ALL SELECT report, 3, 'Number of adverse events', true, cohort, label, events, events FROM cohorts
    UNION ALL SELECT report, 2, pt, false, cohort, label, coalesce(n_subjects, 0), subjects FROM terms
    UNION ALL SELECT report, 3, pt, false, cohort, label, coalesce(n_events, 0), events FROM terms
), totals AS (
    SELECT report, table_no, item, is_total, sum(n) AS n, sum(denom) AS denom,
        row_number() OVER (PARTITION BY report, table_no ORDER BY sum(n) DESC, item, is_total DESC) AS row_no
    FROM by_cohort GROUP BY report, table_no, item, is_total
), shares AS (
    SELECT by_cohort.*, row_no FROM by_cohort JOIN totals USING (report, table_no, item, is_total)
    UNION ALL BY NAME SELECT *, 'All' AS cohort, 'All' AS label FROM totals
)
SELECT report, table_no, item, is_total, cohort, label, n::BIGINT AS n, denom::BIGINT AS denom, cell, row_no,
    dense_rank() OVER (PARTITION BY report ORDER BY cohort = 'All', cohort)::INT AS col_no
FROM {{formatted_shares}}
