WITH units AS (
    SELECT flags.*,
        CASE upper(trim(sex, ' ')) WHEN 'F' THEN 'F' WHEN 'M' THEN 'M' ELSE 'Unknown' END AS sex,
        CASE WHEN age IS NULL THEN 'Unknown' WHEN age < 65 THEN '<65' ELSE '65+' END AS age_band
    FROM {{subject_flags}} AS flags LEFT JOIN subjects USING (subject_id)
)
SELECT coalesce(units.cohort, 'All') AS cohort, coalesce(units.sex, 'All') AS sex,
    coalesce(units.age_band, 'All') AS age_band, count(*) AS n_subjects, sum(COLUMNS('^any_')::INT)::BIGINT
FROM units
GROUP BY CUBE (units.cohort, units.sex, units.age_band)
HAVING count(*) > 0
