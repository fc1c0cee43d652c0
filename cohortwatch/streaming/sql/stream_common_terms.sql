SELECT * FROM {{common_term_counts}}
