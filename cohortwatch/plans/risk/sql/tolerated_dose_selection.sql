WITH judged AS (
    SELECT *, EXISTS (
        FROM ae_records WHERE subject_id = subjects.subject_id AND start_date - first_dose_date BETWEEN 0 AND 27
            AND causality_coded = 'Related' AND (sae = 'Yes' OR severity_label = 'Severe')
    ) AS toxic
    FROM subjects WHERE first_dose_date IS NOT NULL AND isfinite(dose_mg) AND dose_mg > 0
), doses AS (
    SELECT study_id, dose_mg, count(*) AS n_evaluable, count(*) FILTER (toxic) AS n_toxic,
        sum(n_evaluable) OVER rising AS evaluable_so_far, sum(n_toxic) OVER rising AS toxic_so_far
    FROM judged WHERE toxic OR last_contact_date - first_dose_date >= 27
    GROUP BY study_id, dose_mg
    WINDOW rising AS (PARTITION BY study_id ORDER BY dose_mg)
), stretches AS (
    -- A fitted rate is the highest, over all lower ends, of the lowest rate of a stretch around the dose.
    SELECT this.study_id, this.dose_mg, this.n_evaluable, this.n_toxic, low.dose_mg AS lower_end,
        min((high.toxic_so_far - low.toxic_so_far + low.n_toxic)
            / (high.evaluable_so_far - low.evaluable_so_far + low.n_evaluable)) AS rate
    FROM doses AS this
    JOIN doses AS low ON low.study_id = this.study_id AND low.dose_mg <= this.dose_mg
    JOIN doses AS high ON high.study_id = this.study_id AND high.dose_mg >= this.dose_mg
    GROUP BY ALL
), fitted AS (
    SELECT study_id, dose_mg, n_evaluable, n_toxic, max(rate) AS fitted_rate FROM stretches GROUP BY ALL
)
SELECT *, dose_mg IS NOT DISTINCT FROM
    max(dose_mg) FILTER (n_evaluable >= 3 AND fitted_rate <= 0.25) OVER (PARTITION BY study_id) AS is_selected
FROM fitted
