-- The true counts that the sketches of the watch lists estimate.
WITH RECURSIVE nested AS (
    SELECT basket_id AS item, basket_id FROM term_baskets
    UNION
    SELECT item, child.basket_id FROM nested JOIN term_baskets AS child ON child.parent_basket_id = nested.basket_id
), watched AS (
    SELECT DISTINCT item, [subject_id] AS who
    FROM (SELECT item, unnest(terms) AS pt FROM nested JOIN term_baskets USING (basket_id)) JOIN ae_records USING (pt)
), sizes AS (
    SELECT item, count(*) AS n FROM watched GROUP BY item
), shared AS (
    SELECT a.item AS basket_a, b.item AS basket_b, count(*) AS n FROM watched AS a JOIN watched AS b USING (who)
    GROUP BY ALL
)
SELECT a.item AS basket_a, b.item AS basket_b, coalesce(shared.n, 0) AS n_both, a.n - n_both AS n_only_a,
    b.n - n_both AS n_only_b
FROM sizes AS a JOIN sizes AS b ON a.item < b.item
LEFT JOIN shared ON shared.basket_a = a.item AND shared.basket_b = b.item
