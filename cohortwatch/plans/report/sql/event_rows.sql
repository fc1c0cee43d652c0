SELECT * EXCLUDE (reported_term, narrative, entered_at) FROM ae_records WHERE pt IS NOT NULL
