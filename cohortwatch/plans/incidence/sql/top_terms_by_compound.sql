WITH records AS (SELECT * FROM {{pooled_records}} JOIN studies USING (study_id)),
sizes AS (
    SELECT compound, count(DISTINCT [subject_id]) FILTER (NOT pooled) AS active_denom,
        count(DISTINCT [subject_id]) FILTER (pooled) AS placebo_denom
    FROM records GROUP BY compound
), terms AS (
    SELECT compound, pt, count(DISTINCT [subject_id]) FILTER (NOT pooled) AS n_active,
        count(DISTINCT [subject_id]) FILTER (pooled) AS n_placebo
    FROM records WHERE pt IS NOT NULL GROUP BY compound, pt
)
SELECT compound, row_number() OVER (PARTITION BY compound ORDER BY n_active DESC, pt)::INT AS term_rank,
    pt, n_active, active_denom, n_placebo, placebo_denom
FROM terms JOIN sizes USING (compound)
WHERE n_active >= 2
QUALIFY term_rank <= 10
