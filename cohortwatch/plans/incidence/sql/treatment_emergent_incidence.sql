WITH roster AS (SELECT * FROM {{pooled_subjects}} WHERE cohort IS NOT NULL AND first_dose_date IS NOT NULL),
sizes AS (SELECT cohort, count(*) AS denom FROM roster GROUP BY cohort),
found AS (
    SELECT pt AS item, cohort, subject_id
    FROM ae_records JOIN roster USING (subject_id)
    WHERE pt IS NOT NULL AND (start_date IS NULL
        OR (start_date >= first_dose_date AND (last_dose_date IS NULL OR start_date <= last_dose_date + 30)))
), items AS (SELECT item FROM found GROUP BY item HAVING count(DISTINCT subject_id) >= 2)
SELECT item AS pt, * EXCLUDE (item), 100 * n_subjects / denom AS "percent" FROM {{incidence_grid}}
