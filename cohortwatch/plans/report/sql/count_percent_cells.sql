WITH sizes AS (
    SELECT study_id, group_number, count(pt) AS denom FROM ae_records GROUP BY ALL
), terms AS (
    SELECT study_id, group_number, pt, count(*) AS n FROM ae_records WHERE pt IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT n, denom
    FROM terms JOIN sizes ON terms.study_id = sizes.study_id
        AND terms.group_number IS NOT DISTINCT FROM sizes.group_number
    UNION SELECT 0, denom FROM sizes
    UNION SELECT denom, denom FROM sizes
)
SELECT * FROM {{formatted_shares}}
