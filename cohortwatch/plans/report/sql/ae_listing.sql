WITH records AS (SELECT *, bool_or(pooled) OVER () AS any_placebo FROM {{cohort_records}})
SELECT
    row_number() OVER (
        ORDER BY CASE WHEN NOT any_placebo THEN group_number END, cohort,
            randomisation_id NULLS LAST, start_date NULLS LAST, row_id
    ) AS row_no,
    label AS group_label, randomisation_id, pt, start_date, start_time, end_date, end_time,
    outcome, severity_label, causality_coded
FROM records
WHERE pt IS NOT NULL
