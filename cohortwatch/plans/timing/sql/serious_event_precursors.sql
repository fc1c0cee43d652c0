SELECT this.row_id, this.study_id, this.subject_id, this.pt, this.start_date,
    earlier.row_id AS prior_row_id, earlier.pt AS prior_pt, earlier.severity_label AS prior_severity,
    (this.start_date - earlier.start_date)::INT AS gap_days,
    CASE WHEN earlier.row_id IS NOT NULL THEN coalesce(earlier.end_date >= this.start_date, true) END AS prior_running
FROM (FROM ae_records WHERE sae = 'Yes') AS this
LEFT JOIN (FROM ae_records WHERE pt IS NOT NULL) AS earlier
    ON earlier.subject_id = this.subject_id AND earlier.start_date < this.start_date
QUALIFY row_number() OVER (PARTITION BY this.row_id ORDER BY earlier.start_date DESC, earlier.row_id DESC) = 1
