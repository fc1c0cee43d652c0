-- Every control and the subjects paired with it are set against every term of their compound.
WITH pairs AS (SELECT compound, subject_id, control_id FROM {{placebo_pairs}} JOIN studies USING (study_id)),
had AS {{subject_terms}},
terms AS (
    SELECT DISTINCT compound, pt
    FROM (SELECT compound, unnest([subject_id, control_id]) AS subject_id FROM pairs) JOIN had USING (subject_id)
), matched_sets AS (
    SELECT compound, terms.pt, control_id, count(*) AS size, count(own.pt) AS treated, count(other.pt) AS control
    FROM pairs JOIN terms USING (compound)
    LEFT JOIN had AS own ON own.subject_id = pairs.subject_id AND own.pt = terms.pt
    LEFT JOIN had AS other ON other.subject_id = control_id AND other.pt = terms.pt
    GROUP BY ALL
), centred AS (
    SELECT *, sum(treated - control) OVER term / sum(size) OVER term AS risk_difference
    FROM matched_sets WINDOW term AS (PARTITION BY compound, pt)
)
SELECT compound, pt, sum(size)::BIGINT AS n_pairs, count(*) AS n_sets, sum(treated)::BIGINT AS n_treated,
    sum(control)::BIGINT AS n_control, risk_difference,
    sqrt(sum(pow(treated - control - size * risk_difference, 2)) * count(*) / nullif(count(*) - 1, 0)) / sum(size)
        AS std_error
FROM centred
GROUP BY compound, pt, risk_difference
