WITH newest AS (
    SELECT trial_code, file_id
    FROM csv_files JOIN {{csv_file_validation}} USING (file_id)
    WHERE accepted
    QUALIFY row_number() OVER (PARTITION BY trial_code ORDER BY received_at DESC, file_id DESC) = 1
)
SELECT trial_code, cohort, label, file_id,
    count(*) AS n_records, count(pt) AS n_events, count(DISTINCT [subject_id]) AS n_subjects
FROM newest JOIN {{pooled_transfer_records}} USING (file_id)
GROUP BY ALL
