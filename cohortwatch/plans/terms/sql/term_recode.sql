WITH RECURSIVE resolved AS (
    SELECT pt, pt AS current_pt, 0 AS n_steps FROM term_dictionary WHERE replaced_by IS NULL
    UNION ALL
    SELECT retired.pt, current_pt, n_steps + 1
    FROM resolved JOIN term_dictionary AS retired ON retired.replaced_by = resolved.pt
), in_use AS (
    SELECT pt, count(*) AS n_events FROM ae_records WHERE pt IS NOT NULL GROUP BY pt
)
SELECT pt, coalesce(current_pt, pt) AS current_pt, n_steps,
    CASE WHEN n_steps = 0 THEN 'current' WHEN n_steps > 0 THEN 'recoded'
         WHEN pt IN (SELECT pt FROM term_dictionary) THEN 'broken' ELSE 'unknown' END AS status,
    n_events
FROM in_use LEFT JOIN resolved USING (pt)
