SELECT study_id, date_trunc('week', start_date)::DATE AS week_start, count(*) AS n_events,
    count(*) FILTER (sae = 'Yes') AS n_serious, count(*) FILTER (entered_at::DATE - start_date > 30) AS n_late
FROM ae_records
WHERE pt IS NOT NULL AND start_date IS NOT NULL
GROUP BY ALL
