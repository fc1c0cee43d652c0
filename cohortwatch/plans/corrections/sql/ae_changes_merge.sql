SELECT * EXCLUDE (change_id, is_deleted), change_id AS last_change_id FROM {{stream_change_upsert}} WHERE NOT is_deleted
UNION ALL BY NAME
SELECT * EXCLUDE (reported_term, narrative, entered_at)
FROM ae_records WHERE row_id NOT IN (SELECT row_id FROM ae_changes)
