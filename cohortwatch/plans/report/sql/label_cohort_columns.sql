SELECT DISTINCT col_no, cohort, label FROM {{pooled_summary_cells}}
