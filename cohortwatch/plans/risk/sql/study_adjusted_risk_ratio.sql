WITH counted AS (
    SELECT subject_id, study_id, compound, placebo, avg(placebo::INT) OVER (PARTITION BY study_id) AS placebo_share
    FROM {{pooled_subjects}} JOIN studies USING (study_id)
    WHERE first_dose_date IS NOT NULL
    QUALIFY placebo_share > 0 AND placebo_share < 1
)
SELECT compound, pt, count(DISTINCT study_id) AS n_studies,
    count(*) FILTER (NOT placebo) AS n_active, count(*) FILTER (placebo) AS n_placebo,
    sum(if(placebo, 0, placebo_share)) / (sum(1 - placebo_share) FILTER (placebo)) AS risk_ratio
FROM counted JOIN {{subject_terms}} USING (subject_id)
GROUP BY compound, pt
HAVING count(*) >= 2
