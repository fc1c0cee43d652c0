SELECT file_id, trial_code, count(*) AS n_lines, count(*) FILTER (line_text = '') AS n_empty,
    count(*) FILTER (NOT is_record) AS n_malformed, count(*) FILTER (is_record) AS n_records, count(pt) AS n_events
FROM csv_lines JOIN csv_files USING (file_id)
LEFT JOIN {{split_lines}} USING (file_id, line_id)
LEFT JOIN {{csv_scan}} USING (file_id, line_id)
GROUP BY file_id, trial_code
