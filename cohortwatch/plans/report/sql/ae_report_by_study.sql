WITH reported AS (SELECT study_id AS report, * FROM {{cohort_records}})
SELECT report AS study_id, * EXCLUDE (report, label, col_no) FROM {{summary_cells}}
