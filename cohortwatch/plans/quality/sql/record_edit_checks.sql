WITH checked AS (
    SELECT row_id, study_id,
        subject_id IS NULL AS no_subject,
        pt IS NOT NULL AND start_date IS NULL AS no_start,
        end_date < start_date AS ends_before_start,
        NOT regexp_full_match(start_time, '([01]\d|2[0-3])(:[0-5]\d){2}')
            OR NOT regexp_full_match(end_time, '([01]\d|2[0-3])(:[0-5]\d){2}') AS bad_time,
        pt IS NULL AND reported_term IS NOT NULL AS uncoded,
        pt IS NOT NULL AND pt NOT IN (SELECT pt FROM term_dictionary) AS unknown_term,
        outcome = 'Fatal' AND coalesce(sae, '') <> 'Yes' AS fatal_not_serious,
        outcome = 'Ongoing' AND end_date IS NOT NULL AS ongoing_but_ended
    FROM ae_records
)
SELECT row_id, study_id, rule_name
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (row_id, study_id)) INTO NAME rule_name VALUE broken)
WHERE broken
