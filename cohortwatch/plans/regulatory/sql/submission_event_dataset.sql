WITH derived AS (
    SELECT row_id, ae_records.study_id, subject_id, pt, coalesce(organ_class, 'Unclassified') AS organ_class,
        start_date::VARCHAR
            || if(regexp_full_match(start_time, '([01]\d|2[0-3])(:[0-5]\d){2}'), 'T' || start_time, '') AS started,
        end_date::VARCHAR
            || if(regexp_full_match(end_time, '([01]\d|2[0-3])(:[0-5]\d){2}'), 'T' || end_time, '') AS ended,
        (start_date - first_dose_date + (start_date >= first_dose_date)::INT)::INT AS start_day,
        (end_date - first_dose_date + (end_date >= first_dose_date)::INT)::INT AS end_day,
        first_dose_date IS NOT NULL AND coalesce(start_date >= first_dose_date, true)
            AND coalesce(start_date <= last_dose_date + 30, true) AS is_emergent
    FROM ae_records JOIN subjects USING (subject_id) LEFT JOIN term_dictionary USING (pt)
    WHERE pt IS NOT NULL
), numbered AS (
    SELECT row_id, study_id, subject_id,
        row_number() OVER (PARTITION BY subject_id ORDER BY started NULLS LAST, row_id) AS seq_no,
        * EXCLUDE (row_id, study_id, subject_id)
    FROM derived
)
SELECT *,
    is_emergent AND seq_no = min(seq_no) OVER (PARTITION BY is_emergent, subject_id) AS first_of_subject,
    is_emergent AND seq_no = min(seq_no) OVER (PARTITION BY is_emergent, subject_id, organ_class) AS first_of_class,
    is_emergent AND seq_no = min(seq_no) OVER (PARTITION BY is_emergent, subject_id, pt) AS first_of_term
FROM numbered
