WITH headers AS (
    SELECT file_id, list(clean_name) AS present FROM {{clean_headers}} GROUP BY file_id
), lines AS {{split_lines}},
records AS (
    SELECT *, coalesce(cohort, 'All') = 'All' OR coalesce(label, 'All') = 'All' AS unusable
    FROM {{pooled_transfer_records}}
), split_keys AS (
    SELECT file_id FROM records WHERE NOT unusable GROUP BY file_id, cohort HAVING count(DISTINCT label) > 1
), shared_labels AS (
    SELECT file_id FROM records WHERE NOT unusable GROUP BY file_id, lower(label) HAVING count(DISTINCT cohort) > 1
), counted AS (
    SELECT file_id,
        (SELECT count(*) FROM lines WHERE file_id = headers.file_id AND is_record) AS n_records,
        (SELECT count(*) FROM lines WHERE file_id = headers.file_id AND NOT is_record) AS n_malformed,
        coalesce(array_to_string(list_filter(
            ['aesi', 'causality_coded', 'discontinuation', 'end_date', 'end_time', 'group_label', 'group_number',
             'outcome', 'pt', 'randomisation_id', 'sae', 'severity_label', 'start_date', 'start_time', 'subject_id',
             'treatment_assignment'],
            lambda name: NOT list_contains(present, name)), ','), '') AS missing_columns,
        (SELECT count(*) FROM records WHERE file_id = headers.file_id AND unusable) AS n_unusable,
        (SELECT count(*) FROM split_keys WHERE file_id = headers.file_id) AS key_conflicts,
        (SELECT count(*) FROM shared_labels WHERE file_id = headers.file_id) AS label_conflicts
    FROM headers
)
SELECT *, missing_columns = '' AND n_unusable + key_conflicts + label_conflicts = 0 AS accepted FROM counted
