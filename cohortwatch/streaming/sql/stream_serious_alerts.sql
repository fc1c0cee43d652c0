SELECT DISTINCT study_id, subject_id, pt, start_date, compound
FROM ae_records LEFT JOIN studies USING (study_id)
WHERE sae = 'Yes' OR outcome = 'Fatal'
