WITH counts AS {{common_term_counts}}
SELECT * FROM counts
UNION ALL SELECT pt, 'All', sum(n_subjects)::BIGINT, sum(n_events)::BIGINT FROM counts GROUP BY pt
