WITH events AS (
    SELECT *, entered_at::DATE <= cutoff_date AS in_cut
    FROM ae_records JOIN studies USING (study_id)
    WHERE pt IS NOT NULL AND cutoff_date IS NOT NULL
)
SELECT study_id, pt,
    count(*) FILTER (in_cut) AS events_cut,
    count(DISTINCT [subject_id]) FILTER (in_cut) AS subjects_cut,
    count(*) AS events_now,
    count(DISTINCT [subject_id]) AS subjects_now,
    count(*) FILTER (NOT in_cut AND start_date <= cutoff_date) AS late_events,
    subjects_cut < 2 AND subjects_now >= 2 AS newly_common
FROM events
GROUP BY study_id, pt
