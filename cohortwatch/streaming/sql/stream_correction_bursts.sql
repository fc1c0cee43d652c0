WITH timely AS (
    SELECT DISTINCT change_id, change_kind, study_id, changed_at FROM ae_changes
    WHERE received_at >= changed_at AND received_at < changed_at + INTERVAL 168 HOURS
), marked AS (
    SELECT *, changed_at > lag(changed_at) OVER (PARTITION BY study_id ORDER BY changed_at) + INTERVAL 24 HOURS AS opens
    FROM timely
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY study_id ORDER BY changed_at) AS burst FROM marked
)
SELECT study_id, min(changed_at) AS first_at, max(changed_at) AS last_at, count(*) AS n_changes,
    count(*) FILTER (change_kind = 'delete') AS n_deletes
FROM numbered GROUP BY study_id, burst
