-- Each subject of a study without placebo, with the nearest of all possible controls.
WITH counted AS (
    SELECT subject_id, study_id, compound, upper(trim(sex, ' ')) AS sex, age::DOUBLE AS age, weight_kg,
        lower(treatment_assignment) = 'placebo' AS is_placebo
    FROM subjects JOIN studies USING (study_id)
    WHERE first_dose_date IS NOT NULL AND age IS NOT NULL AND isfinite(weight_kg)
        AND upper(trim(sex, ' ')) IN ('F', 'M')
)
SELECT treated.study_id, treated.subject_id, control.subject_id AS control_id,
    abs(treated.age - control.age) + abs(treated.weight_kg - control.weight_kg) AS distance
FROM counted AS treated JOIN counted AS control USING (compound, sex)
WHERE control.is_placebo
    AND treated.study_id NOT IN (SELECT study_id FROM subjects WHERE lower(treatment_assignment) = 'placebo')
QUALIFY row_number() OVER (PARTITION BY treated.subject_id ORDER BY distance, control_id) = 1
