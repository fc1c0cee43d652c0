SELECT pt, cohort, n_events FROM {{common_term_counts}}
