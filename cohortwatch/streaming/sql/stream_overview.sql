SELECT coalesce(flags.cohort, 'All') AS cohort, count(*) AS n_subjects, sum(COLUMNS('^any_')::INT)::BIGINT
FROM {{subject_flags}} AS flags
GROUP BY ROLLUP (flags.cohort)
HAVING count(*) > 0
