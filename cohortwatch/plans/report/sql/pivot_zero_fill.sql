PIVOT {{common_term_counts}} ON cohort USING coalesce(first(n_events), 0) GROUP BY pt
