WITH released AS {{released_values}},
clues AS (
    SELECT DISTINCT subject_id, knows, study_id, sex, age_band,
        if(knows LIKE '%cohort%', group_label, NULL) AS group_label,
        if(knows LIKE '%cohort%', treatment_assignment, NULL) AS treatment_assignment,
        if(knows LIKE '%term%', pt, NULL) AS pt
    FROM released, unnest(['demographics', 'cohort', 'term', 'cohort and term']) AS outsiders(knows)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY knows, study_id, sex, age_band, group_label, treatment_assignment, pt) AS size
    FROM clues
), crowds AS (
    SELECT study_id, knows, subject_id, min(size) AS crowd FROM sized GROUP BY ALL
)
SELECT study_id, knows, count(*) AS n_subjects, count(*) FILTER (crowd < 5) AS n_exposed,
    count(*) FILTER (crowd = 1) AS n_unique, min(crowd) AS least_crowd, avg(1 / crowd) AS mean_risk
FROM crowds
GROUP BY ALL
