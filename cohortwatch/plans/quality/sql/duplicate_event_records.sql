SELECT row_id, min(row_id) OVER copies AS original_row_id, count(*) OVER copies AS n_copies, study_id, subject_id, pt
FROM ae_records
WHERE pt IS NOT NULL
WINDOW copies AS (
    PARTITION BY study_id, subject_id, randomisation_id, group_number, group_label, treatment_assignment, pt,
        start_date, start_time, end_date, end_time, outcome, severity_label, causality_coded, aesi, sae, discontinuation
)
QUALIFY row_id <> original_row_id
