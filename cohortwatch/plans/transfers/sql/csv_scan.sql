WITH fields AS (
    SELECT file_id, line_id, generate_subscripts(fields, 1) AS col_no, trim(unnest(fields), ' ' || chr(9)) AS field
    FROM {{split_lines}} WHERE is_record
), cells AS (
    SELECT file_id, line_id, clean_name,
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) AS unquoted,
        nullif(nullif(trim(unquoted, ' ' || chr(9)), ''), 'NA') AS content
    FROM fields JOIN {{clean_headers}} USING (file_id, col_no)
)
PIVOT cells
ON clean_name IN (
    'subject_id', 'randomisation_id', 'group_number', 'group_label', 'treatment_assignment', 'pt', 'start_date',
    'start_time', 'end_date', 'end_time', 'outcome', 'severity_label', 'causality_coded', 'aesi', 'sae',
    'discontinuation'
)
USING max(content)
GROUP BY file_id, line_id
