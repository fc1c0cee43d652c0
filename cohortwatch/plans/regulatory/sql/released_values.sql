-- The rows of a release beside their confidential ids, without the new numbers, which depend on the seed.
WITH given AS (
    SELECT * REPLACE (CASE WHEN upper(trim(sex, ' ')) IN ('F', 'M') THEN upper(trim(sex, ' ')) END AS sex),
        if(age > 80, 80, floor(age / 10) * 10)::INT AS age_band
    FROM subjects
), banded AS (
    SELECT * REPLACE (if(count(*) OVER (PARTITION BY age_band, sex, study_id) < 5, NULL, age_band) AS age_band)
    FROM given
), sexed AS (
    SELECT * REPLACE (if(count(*) OVER (PARTITION BY age_band, sex, study_id) < 5, NULL, sex) AS sex)
    FROM banded
), hidden AS (
    SELECT * REPLACE (if(count(*) OVER (PARTITION BY age_band, sex, study_id) < 5, NULL, study_id) AS study_id)
    FROM sexed
)
SELECT subject_id, row_id, hidden.study_id, sex, age_band, hidden.group_label, hidden.treatment_assignment, pt,
    (start_date - first_dose_date)::INT AS days_to_start, (end_date - first_dose_date)::INT AS days_to_end,
    outcome, severity_label, causality_coded, aesi, sae, discontinuation
FROM hidden JOIN {{flat_input_assembly}} USING (subject_id)
