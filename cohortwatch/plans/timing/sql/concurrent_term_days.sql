WITH days AS (
    SELECT DISTINCT subject_id, pt, unnest(generate_series(
        greatest(start_date, first_dose_date) - first_dose_date,
        least(greatest(start_date, coalesce(end_date, last_contact_date)), last_contact_date) - first_dose_date
    )) AS day
    FROM ae_records JOIN subjects USING (subject_id)
    WHERE pt IS NOT NULL AND start_date IS NOT NULL AND first_dose_date <= last_contact_date
), shared AS (
    -- Consecutive days are equally far ahead of their ranks.
    SELECT subject_id, a.pt AS pt_a, b.pt AS pt_b,
        day - row_number() OVER (PARTITION BY subject_id, a.pt, b.pt ORDER BY day) AS spell
    FROM days AS a JOIN days AS b USING (subject_id, day) WHERE a.pt < b.pt
), spells AS (
    SELECT *, count(*) AS length FROM shared GROUP BY ALL
)
SELECT pt_a, pt_b, count(*) AS n_spells, count(DISTINCT subject_id) AS n_subjects, sum(length)::BIGINT AS n_days,
    max(length)::INT AS longest_days
FROM spells GROUP BY ALL
