WITH reported AS (SELECT study_id AS report, * FROM {{cohort_records}})
SELECT report AS study_id, coalesce(flags.cohort, 'All') AS cohort, count(*) AS n_subjects,
    sum(COLUMNS('^any_')::INT)::BIGINT
FROM {{flags_by_report}} AS flags
GROUP BY report, ROLLUP (flags.cohort)
