WITH RECURSIVE sizes(cohort, denom) AS {{subjects_per_cohort}},
items AS (SELECT basket_id AS item FROM term_baskets),
nested AS (
    SELECT item, item AS basket_id FROM items
    UNION
    SELECT item, child.basket_id FROM nested JOIN term_baskets AS child ON child.parent_basket_id = nested.basket_id
), members AS (
    SELECT DISTINCT item, unnest(terms) AS pt FROM nested JOIN term_baskets USING (basket_id)
), found AS (
    SELECT item, cohort, subject_id FROM {{cohort_records}} JOIN members USING (pt)
)
SELECT item AS basket_id, * EXCLUDE (item) FROM {{incidence_grid}}
