WITH reported AS (SELECT 0 AS report, * FROM {{cohort_records}}),
listing AS (SELECT 0 AS report, * FROM {{ae_listing}})
SELECT table_no, row_no, line FROM {{report_lines}}
