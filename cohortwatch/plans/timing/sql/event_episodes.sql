WITH used AS (
    SELECT subject_id, pt, sae, start_date, greatest(start_date, coalesce(end_date, 'infinity'::DATE)) AS covers_to
    FROM ae_records WHERE subject_id IS NOT NULL AND pt IS NOT NULL AND start_date IS NOT NULL
), openings AS (
    -- An episode starts where no record covers the day before.
    SELECT DISTINCT subject_id, pt, start_date AS first_day FROM used AS this
    WHERE NOT EXISTS (
        FROM used WHERE subject_id = this.subject_id AND pt = this.pt
            AND this.start_date - 1 BETWEEN start_date AND covers_to
    )
)
SELECT used.subject_id, used.pt,
    row_number() OVER (PARTITION BY used.subject_id, used.pt ORDER BY first_day)::INT AS episode_no,
    first_day, nullif(max(covers_to), 'infinity'::DATE) AS last_day, count(*) AS n_records,
    count(*) FILTER (sae = 'Yes') > 0 AS is_serious
FROM used ASOF JOIN openings ON used.subject_id = openings.subject_id AND used.pt = openings.pt
    AND start_date >= first_day
GROUP BY used.subject_id, used.pt, first_day
