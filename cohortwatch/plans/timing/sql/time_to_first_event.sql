WITH outcomes AS (
    SELECT *, (
        SELECT min(start_date) FROM ae_records
        WHERE subject_id = roster.subject_id AND pt IS NOT NULL
            AND start_date BETWEEN first_dose_date AND last_contact_date
    ) AS onset
    FROM {{observed_subjects}} AS roster
), by_day AS (
    SELECT cohort, (coalesce(onset, last_contact_date) - first_dose_date + 1)::INT AS study_day,
        count(onset) AS n_failed, count(*) - count(onset) AS n_censored
    FROM outcomes GROUP BY ALL
), at_risk AS (
    SELECT *, sum(n_failed + n_censored) OVER (PARTITION BY cohort ORDER BY study_day DESC)::BIGINT AS n_at_risk
    FROM by_day
)
SELECT cohort, study_day, n_at_risk, n_failed, n_censored,
    product(1 - n_failed / n_at_risk) OVER (PARTITION BY cohort ORDER BY study_day) AS event_free
FROM at_risk
