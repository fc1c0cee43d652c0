WITH cases AS (
    SELECT compound, pt, entered_at::DATE AS day, lower(treatment_assignment) IS NOT DISTINCT FROM 'placebo' AS placebo
    FROM ae_records JOIN studies USING (study_id) WHERE sae = 'Yes'
), openings AS (
    SELECT compound, min(opened_on) AS opened FROM studies GROUP BY compound HAVING opened IS NOT NULL
), years AS (
    SELECT compound, year_no::INT AS year_no, (opened + to_years(year_no::INT - 1))::DATE AS year_start,
        (opened + to_years(year_no::INT))::DATE AS next_start
    FROM openings JOIN (SELECT compound, max(day) AS last_case FROM cases GROUP BY compound) USING (compound),
        unnest(range(1, greatest(year(last_case) - year(opened), 0) + 2)) AS numbers(year_no)
    WHERE year_no = 1 OR year_start <= last_case
), exposure AS (
    SELECT compound, year_no,
        count(*) FILTER (lower(treatment_assignment) IS DISTINCT FROM 'placebo') AS active_dosed,
        count(*) FILTER (lower(treatment_assignment) = 'placebo') AS placebo_dosed
    FROM subjects JOIN studies USING (study_id) JOIN years USING (compound) WHERE first_dose_date < next_start
    GROUP BY ALL
)
SELECT compound, pt, year_no, year_start, count(*) FILTER (year_no = 1 OR day >= year_start) AS n_new,
    count(*) FILTER (NOT placebo) AS active_cases, count(*) FILTER (placebo) AS placebo_cases,
    coalesce(active_dosed, 0) AS active_dosed, coalesce(placebo_dosed, 0) AS placebo_dosed
FROM cases JOIN years USING (compound) LEFT JOIN exposure USING (compound, year_no)
WHERE day < next_start
GROUP BY ALL
