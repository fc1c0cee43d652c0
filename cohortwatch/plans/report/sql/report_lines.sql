-- All four tables as text, over the enclosing query's reported(report, ...) and its numbered listing.
WITH cells AS {{summary_cells}}
SELECT report, table_no, row_no, item || '|' || string_agg(cell, '|' ORDER BY col_no) AS line
FROM cells GROUP BY report, table_no, row_no, item
UNION ALL
SELECT report, table_no, 0, if(table_no = 1, 'item|', 'pt|') || string_agg(coalesce(label, ''), '|' ORDER BY col_no)
FROM cells WHERE row_no = 1 GROUP BY report, table_no
UNION ALL
SELECT DISTINCT report, 4, 0, 'Group|Rnd. ID|PT|Start Date|Start Time|End Date|End Time|Outcome|Severity|Causality'
FROM cells
UNION ALL
SELECT report, 4, row_no,
    concat(group_label, '|', randomisation_id, '|', pt, '|', start_date, '|', start_time, '|', end_date, '|',
        end_time, '|', outcome, '|', severity_label, '|', causality_coded)
FROM listing
