WITH pairs AS (SELECT *, count(*) OVER (PARTITION BY study_id) AS n_pairs FROM {{placebo_pairs}}),
members AS (
    SELECT study_id, n_pairs, unnest([subject_id, control_id]) AS subject_id, unnest([true, false]) AS is_treated
    FROM pairs
)
SELECT study_id, pt, n_pairs, count(*) FILTER (is_treated) AS n_treated, count(*) FILTER (NOT is_treated) AS n_control
FROM members JOIN {{subject_terms}} USING (subject_id)
GROUP BY ALL
