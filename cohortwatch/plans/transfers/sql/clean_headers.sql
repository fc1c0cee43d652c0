WITH RECURSIVE headings AS (
    SELECT file_id,
        regexp_extract_all(ltrim(header_text, chr(65279)) || ',', '([ \t]*"(?:[^"]|"")*"[^,]*|[^,]*),', 1) AS raw
    FROM csv_files
), spelt AS (
    SELECT file_id, generate_subscripts(raw, 1) AS col_no,
        unnest(raw).regexp_replace('["''‘’“”]', '', 'g')
            .replace('%', ' percent ').replace('#', ' number ').strip_accents()
            .regexp_replace('(\p{Ll})(\p{Lu})', '\1 \2', 'g').regexp_replace('(\p{Lu})(\p{Lu}\p{Ll})', '\1 \2', 'g')
            .lower().regexp_extract_all('[a-z0-9]+') AS words
    FROM headings
), joined AS (
    SELECT *, coalesce(array_to_string(words, '_'), '') AS name FROM spelt
), passes AS (
    SELECT file_id, list(if(regexp_matches(name, '^[a-z]'), name, 'x' || name) ORDER BY col_no) AS clean
    FROM joined GROUP BY file_id
    UNION ALL
    SELECT file_id, list_transform(clean, lambda name, place:
        concat_ws('_', name, nullif(len(list_filter(clean[1:place], lambda other: other = name)), 1)))
    FROM passes WHERE list_unique(clean) < len(clean)
)
SELECT file_id, generate_subscripts(clean, 1)::INT AS col_no, unnest(clean) AS clean_name
FROM passes
WHERE list_unique(clean) = len(clean)
