WITH held AS (SELECT *, count(*) OVER (PARTITION BY pt) AS n FROM {{subject_terms}})
SELECT a.pt AS pt_a, b.pt AS pt_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT subject_id) FROM ae_records) / (a.n * b.n) AS lift
FROM held AS a JOIN held AS b ON a.subject_id = b.subject_id AND a.pt < b.pt
GROUP BY a.pt, b.pt, a.n, b.n
HAVING count(*) >= 2
