WITH RECURSIVE links AS (
    SELECT unnest([pt_a, pt_b]) AS pt, unnest([pt_b, pt_a]) AS other
    FROM {{term_cooccurrence}} WHERE n_both >= 3 AND 20 * n_both >= n_a + n_b - n_both
), reached AS (
    SELECT pt, pt AS other FROM links
    UNION
    SELECT reached.pt, links.other FROM reached JOIN links ON links.pt = reached.other
)
SELECT pt, min(other) AS cluster_pt, count(*) AS cluster_size,
    (SELECT count(*) FROM links WHERE pt = reached.pt) AS n_links
FROM reached
GROUP BY pt
