SELECT row_id, change_id, change_kind = 'delete' AS is_deleted,
    * EXCLUDE (row_id, change_id, change_kind, changed_at, received_at)
FROM ae_changes
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY change_id DESC) = 1
