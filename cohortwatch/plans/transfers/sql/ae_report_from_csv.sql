WITH reported AS (
    SELECT file_id AS report, *, bool_or(pooled) OVER (PARTITION BY file_id) AS any_placebo
    FROM {{pooled_transfer_records}}
    WHERE file_id IN (SELECT file_id FROM {{csv_file_validation}} WHERE accepted)
), typed AS (
    SELECT file_id, list(column_name) AS numbers FROM {{csv_column_types}} WHERE column_type = 'bigint' GROUP BY file_id
), listing AS (
    SELECT * REPLACE (label AS group_label),
        row_number() OVER (
            PARTITION BY report
            ORDER BY CASE WHEN 'group_number' IN numbers AND NOT any_placebo THEN cohort::BIGINT END, cohort,
                CASE WHEN 'randomisation_id' IN numbers THEN randomisation_id::BIGINT END NULLS LAST,
                    randomisation_id NULLS LAST,
                CASE WHEN 'start_date' IN numbers THEN start_date::BIGINT END NULLS LAST, start_date NULLS LAST,
                line_id
        ) AS row_no
    FROM reported LEFT JOIN typed USING (file_id)
    WHERE pt IS NOT NULL
)
SELECT report AS file_id, table_no, row_no, line FROM {{report_lines}}
