SELECT pt, sum(n_subjects)::BIGINT AS total, row_number() OVER (ORDER BY sum(n_subjects) DESC, pt) AS row_no
FROM {{common_term_counts}}
GROUP BY pt
