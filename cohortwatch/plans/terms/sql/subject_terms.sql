-- The distinct terms of each identified subject.
SELECT DISTINCT subject_id, pt FROM ae_records WHERE subject_id IS NOT NULL AND pt IS NOT NULL
