SELECT item AS pt, cohort, max(n) FILTER (table_no = 2) AS n_subjects, max(n) FILTER (table_no = 3) AS n_events
FROM {{pooled_summary_cells}}
WHERE table_no > 1 AND NOT is_total
GROUP BY item, cohort
