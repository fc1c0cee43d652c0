SELECT item AS pt, cohort, n, denom FROM {{ae_subject_incidence}} WHERE NOT is_total
