SELECT item AS pt, cohort, n, denom FROM {{ae_event_frequency}} WHERE NOT is_total
