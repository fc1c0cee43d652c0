SELECT subjects.subject_id, subjects.study_id, sex, age, dose_mg, count(pt) AS n_events, count(DISTINCT pt) AS n_terms,
    coalesce(list(struct_pack(row_id, pt, start_date, end_date, severity_label, outcome)
        ORDER BY start_date NULLS LAST, row_id)
        FILTER (pt IS NOT NULL), []) AS timeline
FROM subjects LEFT JOIN ae_records USING (subject_id)
GROUP BY ALL
