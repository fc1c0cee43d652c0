WITH pairs AS (SELECT *, count(*) OVER (PARTITION BY study_id, control_id) AS uses FROM {{placebo_pairs}})
SELECT treated.study_id, count(control_id) AS n_pairs, count(*) - n_pairs AS n_unmatched,
    count(DISTINCT control_id) AS n_controls, coalesce(n_pairs / avg(uses), 0) AS effective_controls,
    avg(distance) AS mean_distance, max(distance) AS max_distance,
    avg(treated.age::DOUBLE - control.age) / nullif(
        sqrt((var_pop(treated.age) FILTER (control_id IS NOT NULL) + var_pop(control.age)) / 2), 0
    ) AS age_difference,
    avg(treated.weight_kg - control.weight_kg) / nullif(
        sqrt((var_pop(treated.weight_kg) FILTER (control_id IS NOT NULL) + var_pop(control.weight_kg)) / 2), 0
    ) AS weight_difference
FROM subjects AS treated
LEFT JOIN pairs ON pairs.subject_id = treated.subject_id
LEFT JOIN subjects AS control ON control.subject_id = control_id
WHERE treated.study_id NOT IN (SELECT study_id FROM subjects WHERE lower(treatment_assignment) = 'placebo')
GROUP BY treated.study_id
