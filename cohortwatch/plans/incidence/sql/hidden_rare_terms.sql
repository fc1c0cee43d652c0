WITH in_study AS (
    SELECT compound, study_id, pt, count(DISTINCT [subject_id]) AS affected, count(*) AS n_events,
        count(*) FILTER (sae = 'Yes') AS n_serious
    FROM ae_records JOIN studies USING (study_id) WHERE pt IS NOT NULL GROUP BY ALL
)
SELECT compound, pt,
    count(*) FILTER (affected = 1) AS hiding_studies,
    count(*) FILTER (affected > 1) AS showing_studies,
    sum(affected)::BIGINT AS n_subjects,
    (sum(n_events) FILTER (affected = 1))::BIGINT AS hidden_events,
    (sum(n_serious) FILTER (affected = 1))::BIGINT AS hidden_serious
FROM in_study
GROUP BY compound, pt
HAVING hiding_studies >= 2
