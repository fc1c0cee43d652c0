WITH sizes(cohort, denom) AS {{subjects_per_cohort}},
classed AS (
    SELECT coalesce(organ_class, 'Unclassified') AS organ_class, pt, cohort, subject_id
    FROM {{cohort_records}} LEFT JOIN term_dictionary USING (pt) WHERE pt IS NOT NULL
), found AS (
    SELECT [organ_class, pt] AS item, cohort, subject_id FROM classed
    UNION ALL SELECT [organ_class], cohort, subject_id FROM classed
), items AS (SELECT DISTINCT item FROM found),
cells AS (
    SELECT item[1] AS organ_class, item[2] AS pt, * EXCLUDE (item),
        max(n_subjects) FILTER (cohort = 'All' AND len(item) = 1) OVER (PARTITION BY item[1]) AS class_total,
        max(n_subjects) FILTER (cohort = 'All') OVER (PARTITION BY item) AS total
    FROM {{incidence_grid}}
)
SELECT * EXCLUDE (class_total, total),
    dense_rank() OVER (ORDER BY class_total DESC, organ_class, pt IS NOT NULL, total DESC, pt) AS row_no
FROM cells
