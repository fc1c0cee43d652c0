WITH events AS (
    SELECT *, CASE WHEN end_date >= start_date THEN end_date - start_date + 1 END AS n_days
    FROM {{cohort_records}} WHERE pt IS NOT NULL
)
SELECT pt, cohort, count(*) AS n_events, count(*) - count(end_date) AS n_open, count(n_days) AS n_measured,
    avg(n_days) AS mean_days, median(n_days) AS median_days, max(n_days)::INT AS max_days
FROM events
GROUP BY pt, cohort
