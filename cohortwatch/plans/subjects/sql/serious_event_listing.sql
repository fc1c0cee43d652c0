WITH listed AS (
    SELECT *, CASE WHEN outcome = 'Fatal' THEN 1 WHEN sae = 'Yes' THEN 2
        WHEN discontinuation = 'yes' THEN 3 END AS gravity
    FROM ae_records WHERE gravity IS NOT NULL
)
SELECT row_id, listed.study_id,
    row_number() OVER (
        PARTITION BY listed.study_id ORDER BY gravity, listed.randomisation_id NULLS LAST, start_date NULLS LAST, row_id
    ) AS row_no,
    ['death', 'serious', 'discontinuation'][gravity] AS category, listed.randomisation_id, sex, age, pt, start_date,
    (start_date - first_dose_date + (start_date >= first_dose_date)::INT)::INT AS study_day, narrative
FROM listed LEFT JOIN subjects USING (subject_id)
