WITH cells AS (SELECT *, n / denom AS risk FROM {{subject_denominators}})
SELECT pt, dosed.cohort, dosed.n, dosed.denom, placebo.n AS placebo_n, placebo.denom AS placebo_denom,
    dosed.risk - placebo.risk AS risk_difference,
    1.96 * sqrt(dosed.risk * (1 - dosed.risk) / dosed.denom + placebo.risk * (1 - placebo.risk) / placebo.denom)
        AS half_width,
    dosed.risk / nullif(placebo.risk, 0) AS risk_ratio
FROM cells AS dosed JOIN cells AS placebo USING (pt)
WHERE placebo.cohort = '0' AND dosed.cohort NOT IN ('0', 'All')
