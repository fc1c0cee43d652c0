SELECT pt, cohort, n_subjects FROM {{common_term_counts}}
