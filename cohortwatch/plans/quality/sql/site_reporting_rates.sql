WITH observed AS (
    SELECT study_id, site_id, last_contact_date - first_dose_date + 1 AS n_days,
        (SELECT count(pt) FROM ae_records WHERE subject_id = subjects.subject_id) AS n_events
    FROM subjects WHERE first_dose_date <= last_contact_date
), sites AS (
    SELECT study_id, site_id, count(*) AS n_subjects, sum(n_days)::BIGINT AS n_days, sum(n_events)::BIGINT AS n_events
    FROM observed GROUP BY ALL
)
SELECT *, n_days * (sum(n_events) OVER rest / sum(n_days) OVER rest) AS expected_events,
    n_events / nullif(expected_events, 0) AS ratio
FROM sites
WINDOW rest AS (PARTITION BY study_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
