WITH records AS {{cohort_records}},
sizes AS (
    SELECT study_id, cohort, count(DISTINCT [subject_id]) AS at_risk FROM records GROUP BY ALL
), counts AS (
    SELECT study_id, CASE WHEN sae = 'Yes' THEN 'serious' ELSE 'other' END AS kind, pt, cohort,
        count(DISTINCT [subject_id]) AS n_affected, count(*) AS n_events
    FROM records WHERE pt IS NOT NULL GROUP BY ALL
), listed AS (
    SELECT DISTINCT study_id, kind, pt FROM counts JOIN sizes USING (study_id, cohort)
    WHERE kind = 'serious' OR n_affected * 20 > at_risk
)
SELECT study_id, kind, pt, cohort, coalesce(n_affected, 0) AS n_affected, coalesce(n_events, 0) AS n_events, at_risk
FROM listed JOIN sizes USING (study_id) LEFT JOIN counts USING (study_id, kind, pt, cohort)
