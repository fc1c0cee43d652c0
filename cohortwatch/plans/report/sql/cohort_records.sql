-- The records that have a cohort.
SELECT * FROM {{pooled_records}} WHERE cohort IS NOT NULL
