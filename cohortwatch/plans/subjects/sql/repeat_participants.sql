WITH RECURSIVE links AS (
    SELECT unnest([subject_id, prior_subject_id]) AS one, unnest([prior_subject_id, subject_id]) AS other
    FROM subjects WHERE prior_subject_id IN (SELECT subject_id FROM subjects)
), reached AS (
    SELECT subject_id, subject_id AS other FROM subjects
    UNION
    SELECT subject_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT reached.subject_id, min(other) AS person_id, count(DISTINCT other) AS n_enrolments,
    count(DISTINCT subjects.study_id) AS n_studies, count(DISTINCT pt) AS n_terms
FROM reached JOIN subjects ON subjects.subject_id = other LEFT JOIN ae_records ON ae_records.subject_id = other
GROUP BY reached.subject_id
