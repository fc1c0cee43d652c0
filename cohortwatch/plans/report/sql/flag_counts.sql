SELECT cohort, count(*) AS n_subjects, sum(COLUMNS('^any_')::INT)::BIGINT FROM {{subject_flags}} GROUP BY cohort
