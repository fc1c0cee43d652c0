WITH reported AS (SELECT 0 AS report, * FROM {{cohort_records}})
SELECT * EXCLUDE (report) FROM {{flags_by_report}}
