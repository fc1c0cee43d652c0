-- The records of all files with their cohort and label, placebo rows pooled.
WITH ae_records AS {{csv_scan}}
SELECT * FROM {{pooled_records}}
