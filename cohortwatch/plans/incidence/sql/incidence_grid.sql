-- Each of the enclosing query's items(item) against its sizes(cohort, denom) and "All", counting the
-- rows of its found(item, cohort, subject_id).
WITH counts AS (
    SELECT item, cohort, count(DISTINCT [subject_id]) AS n_subjects, count(*) AS n_events FROM found GROUP BY ALL
)
SELECT items.item, coalesce(sizes.cohort, 'All') AS cohort,
    coalesce(sum(n_subjects), 0)::BIGINT AS n_subjects, coalesce(sum(n_events), 0)::BIGINT AS n_events,
    sum(denom)::BIGINT AS denom
FROM (SELECT item, unnest((SELECT list(cohort) FROM sizes)) AS cohort FROM items) AS items
JOIN sizes ON sizes.cohort = items.cohort
LEFT JOIN counts ON counts.item IS NOT DISTINCT FROM items.item AND counts.cohort = items.cohort
GROUP BY items.item, ROLLUP (sizes.cohort)
