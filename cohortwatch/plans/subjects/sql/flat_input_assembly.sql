SELECT row_id, roster.study_id, roster.subject_id, roster.randomisation_id, roster.group_number, roster.group_label,
    roster.treatment_assignment, pt, start_date, start_time, end_date, end_time, outcome, severity_label,
    causality_coded, aesi, sae, discontinuation
FROM subjects AS roster LEFT JOIN ae_records ON ae_records.subject_id = roster.subject_id AND pt IS NOT NULL
