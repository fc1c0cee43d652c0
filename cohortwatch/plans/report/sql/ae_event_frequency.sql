SELECT * EXCLUDE (table_no) FROM {{pooled_summary_cells}} WHERE table_no = 3
