WITH versions AS (
    SELECT *, row_number() OVER in_order AS version_no, lead(valid_from) OVER in_order AS valid_to,
        NOT is_deleted AND NOT lag(is_deleted) OVER in_order AS comparable
    FROM (
        SELECT *, entered_at AS valid_from, false AS is_deleted FROM ae_records
        UNION ALL BY NAME
        SELECT DISTINCT *, changed_at AS valid_from, change_kind = 'delete' AS is_deleted FROM ae_changes
    )
    WINDOW in_order AS (PARTITION BY row_id ORDER BY change_id NULLS FIRST)
), texts AS (
    SELECT row_id, version_no, [COLUMNS([
        'subject_id', 'randomisation_id', 'group_number', 'group_label', 'treatment_assignment', 'pt', 'start_date',
        'start_time', 'end_date', 'end_time', 'outcome', 'severity_label', 'causality_coded', 'aesi', 'sae',
        'discontinuation'
    ])::VARCHAR] AS "\0"
    FROM versions
), differing AS (
    SELECT row_id, version_no, field
    FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (row_id, version_no)) INTO NAME field VALUE content)
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY row_id, field ORDER BY version_no)
), listed AS (
    SELECT row_id, version_no, string_agg(field, ',' ORDER BY field) AS fields FROM differing GROUP BY ALL
)
SELECT row_id, version_no, change_id, valid_from, valid_to, is_deleted,
    CASE WHEN comparable THEN coalesce(fields, '') END AS changed_columns
FROM versions LEFT JOIN listed USING (row_id, version_no)
