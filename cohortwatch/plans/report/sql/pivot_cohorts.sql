PIVOT {{common_term_counts}} ON cohort USING first(n_subjects) GROUP BY pt
