SELECT serious.row_id, serious.study_id, count(DISTINCT change_id) AS n_follow_ups, min(change_id) AS first_change_id
FROM ae_records AS serious
LEFT JOIN ae_changes ON ae_changes.row_id = serious.row_id
    AND changed_at BETWEEN entered_at AND entered_at + INTERVAL 360 HOURS
WHERE serious.sae = 'Yes'
GROUP BY ALL
