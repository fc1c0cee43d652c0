-- The fields of each line that is not empty and has a known file, and whether it is a record.
WITH widths AS (SELECT file_id, count(*) AS width FROM {{clean_headers}} GROUP BY file_id)
SELECT file_id, line_id,
    regexp_extract_all(line_text || ',', '([ \t]*"(?:[^"]|"")*"[ \t]*|[^,]*),', 1) AS fields,
    len(fields) = width AND NOT list_bool_or(list_transform(fields, lambda field:
        regexp_matches(field, '^[ \t]*"') AND NOT regexp_full_match(field, '[ \t]*"(?:[^"]|"")*"[ \t]*'))) AS is_record
FROM csv_lines JOIN widths USING (file_id)
WHERE line_text <> ''
