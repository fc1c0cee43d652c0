WITH worst AS (
    SELECT pt, cohort, subject_id,
        max(CASE lower(trim(severity_label, ' ')) WHEN 'mild' THEN 1 WHEN 'moderate' THEN 2
            WHEN 'severe' THEN 3 ELSE 0 END) AS grade
    FROM {{cohort_records}} WHERE pt IS NOT NULL GROUP BY ALL
)
SELECT pt, coalesce(worst.cohort, 'All') AS cohort,
    count(*) FILTER (grade = 1) AS n_mild, count(*) FILTER (grade = 2) AS n_moderate,
    count(*) FILTER (grade = 3) AS n_severe, count(*) FILTER (grade = 0) AS n_ungraded, count(*) AS n_subjects
FROM worst
GROUP BY pt, ROLLUP (worst.cohort)
