SELECT * EXCLUDE (table_no, is_total) FROM {{pooled_summary_cells}} WHERE table_no = 1
