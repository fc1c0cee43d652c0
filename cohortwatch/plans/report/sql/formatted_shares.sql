-- The rows of the enclosing query's shares(n, denom), with their rounded percentage and their cell.
WITH neighbours AS (
    SELECT *, (n::DOUBLE / nullif(denom, 0)) * 100 AS v, floor(v * 10) AS lo, ceil(v * 10) AS hi FROM shares
), rounded AS (
    SELECT * EXCLUDE (v, lo, hi),
        CASE WHEN v - lo / 10 < hi / 10 - v THEN lo
             WHEN v - lo / 10 > hi / 10 - v THEN hi
             WHEN lo % 2 = 0 THEN lo
             ELSE hi END / 10 AS "percent"
    FROM neighbours
)
SELECT *,
    printf('%2d%8s', n::BIGINT, CASE WHEN "percent" IS NULL THEN '(NA%)'
                                     WHEN "percent" = 100 THEN '(100%)'
                                     ELSE printf('(%.1f%%)', "percent") END) AS cell
FROM rounded
