WITH wanted AS (
    SELECT file_id, unnest(['group_number', 'randomisation_id', 'start_date', 'end_date']) AS column_name FROM csv_files
), found AS (
    UNPIVOT {{csv_scan}} ON group_number, randomisation_id, start_date, end_date INTO NAME column_name VALUE content
)
SELECT file_id, column_name,
    count(content) AS n_values,
    count(*) FILTER (try_cast(content AS BIGINT)::VARCHAR = content OR content = '-0') AS n_integers,
    count(*) FILTER (length(content) = 10 AND try_cast(content AS DATE)::VARCHAR = content) AS n_dates,
    CASE n_values WHEN 0 THEN 'string' WHEN n_integers THEN 'bigint'
        WHEN n_dates THEN 'date' ELSE 'string' END AS column_type
FROM wanted LEFT JOIN found USING (file_id, column_name)
GROUP BY file_id, column_name
