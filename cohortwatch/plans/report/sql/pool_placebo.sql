SELECT row_id, study_id, subject_id, pt, cohort, label, pooled FROM {{pooled_records}}
