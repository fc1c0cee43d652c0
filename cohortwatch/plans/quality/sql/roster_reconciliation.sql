WITH records AS (SELECT * FROM {{pooled_records}} WHERE subject_id IS NOT NULL),
roster AS {{pooled_subjects}}
SELECT subject_id, 'differs' AS problem, count(*) AS n_rows,
    count(*) FILTER (records.study_id <> roster.study_id
        OR records.cohort IS DISTINCT FROM roster.cohort) AS n_differing
FROM records JOIN roster USING (subject_id) GROUP BY subject_id HAVING n_differing > 0
UNION ALL SELECT subject_id, 'not_enrolled', count(*), 0
FROM records ANTI JOIN roster USING (subject_id) GROUP BY subject_id
UNION ALL SELECT subject_id, 'no_records', 0, 0 FROM roster ANTI JOIN records USING (subject_id)
