WITH winners AS (SELECT DISTINCT trial_code, file_id FROM {{csv_latest_transfer_load}}),
pool AS MATERIALIZED (
    SELECT false AS outside, study_id::VARCHAR AS trial, subject_id, treatment_assignment, group_label, pt
    FROM {{ae_changes_merge}}
    UNION ALL
    SELECT true, trial_code, subject_id, treatment_assignment, group_label, pt
    FROM {{csv_scan}} JOIN winners USING (file_id)
), recoded AS (
    SELECT outside, [outside::VARCHAR, trial] AS trial_key, [outside::VARCHAR, trial, subject_id] AS who,
        current_pt AS pt, if(lower(treatment_assignment) = 'placebo', 'Placebo', group_label) AS label
    FROM pool LEFT JOIN (WITH ae_records AS (FROM pool) FROM {{term_recode}}) USING (pt)
    WHERE label IS NOT NULL
), common AS (
    SELECT pt FROM recoded WHERE pt IS NOT NULL GROUP BY pt HAVING count(DISTINCT who) >= 2
), labels AS (
    SELECT label, count(DISTINCT who) AS denom FROM recoded GROUP BY label
)
SELECT pt, label, count(who) AS n_events, count(DISTINCT who) AS n_subjects, count(DISTINCT trial_key) AS n_trials,
    count(DISTINCT who) FILTER (outside) AS n_outside, denom
FROM common CROSS JOIN labels LEFT JOIN recoded USING (pt, label)
GROUP BY ALL
