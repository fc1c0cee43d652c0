-- Each subject's flags in each cohort of each report, over the enclosing query's reported(report, ...).
SELECT report, subject_id, cohort,
    count(pt) = count(*) AS any_ae,
    count(*) FILTER (causality_coded = 'Related') > 0 AS any_ar,
    count(*) FILTER (aesi = 'Yes') > 0 AS any_aesi,
    count(*) FILTER (sae = 'Yes') > 0 AS any_sae,
    count(*) FILTER (outcome = 'Fatal') > 0 AS any_death,
    count(*) FILTER (discontinuation = 'yes') > 0 AS any_discontinuation
FROM reported
GROUP BY report, subject_id, cohort
