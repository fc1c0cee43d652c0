WITH pairs AS (
    SELECT trial_code, file_id,
        lag(file_id) OVER (PARTITION BY trial_code ORDER BY received_at, file_id) AS previous_file_id
    FROM csv_files
    QUALIFY previous_file_id IS NOT NULL
), records AS {{csv_scan}},
newer AS (
    SELECT pairs.*, records.* EXCLUDE (file_id, line_id) FROM pairs JOIN records ON records.file_id = pairs.file_id
), older AS (
    SELECT pairs.*, records.* EXCLUDE (file_id, line_id) FROM pairs JOIN records ON records.file_id = previous_file_id
), fates AS (
    SELECT *, 'added' AS fate FROM (FROM newer EXCEPT ALL FROM older)
    UNION ALL SELECT *, 'removed' FROM (FROM older EXCEPT ALL FROM newer)
    UNION ALL SELECT *, 'kept' FROM (FROM older INTERSECT ALL FROM newer)
)
SELECT trial_code, file_id, previous_file_id, subject_id,
    count(*) FILTER (fate = 'added') AS n_added,
    count(*) FILTER (fate = 'removed') AS n_removed,
    count(*) FILTER (fate = 'kept') AS n_kept
FROM fates
GROUP BY ALL
HAVING n_added + n_removed > 0
