-- Tables 1 to 3 in long form, over all studies together.
WITH reported AS (SELECT 0 AS report, * FROM {{cohort_records}})
SELECT * EXCLUDE (report) FROM {{summary_cells}}
