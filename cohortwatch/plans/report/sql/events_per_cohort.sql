SELECT cohort, count(pt) AS n_events FROM {{cohort_records}} GROUP BY cohort
