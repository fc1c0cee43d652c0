WITH contents AS (
    SELECT row_id, [change_id] AS change, struct_pack(study_id, subject_id, pt, outcome) AS content,
        (sae = 'Yes' OR outcome = 'Fatal') AND causality_coded = 'Related'
            AND lower(treatment_assignment) IS DISTINCT FROM 'placebo' AS qualifies
    FROM (FROM ae_records UNION ALL BY NAME SELECT DISTINCT * FROM ae_changes)
), versions AS (
    SELECT *, coalesce(qualifies AND NOT is_deleted, false) AS reportable
    FROM (SELECT *, [change_id] AS change FROM {{record_history}}) JOIN contents USING (row_id, change)
), reports AS (
    SELECT *, if(reportable, content, lag(content) OVER in_order) AS told,
        CASE WHEN reportable > lag(reportable, 1, false) OVER in_order THEN 'initial'
             WHEN reportable < lag(reportable) OVER in_order THEN 'withdrawal'
             WHEN reportable AND changed_columns <> '' THEN 'follow_up' END AS report_kind
    FROM versions WINDOW in_order AS (PARTITION BY row_id ORDER BY version_no)
)
SELECT row_id, row_number() OVER (PARTITION BY row_id ORDER BY version_no) AS report_no, version_no, report_kind,
    told.*, valid_from::DATE + if(report_kind = 'initial' AND told.outcome = 'Fatal', 7, 15) AS due_date
FROM reports WHERE report_kind IS NOT NULL
