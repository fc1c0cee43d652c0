WITH shares AS {{event_denominators}}
SELECT pt, cohort, n, denom, (n::DOUBLE / nullif(denom, 0)) * 100 AS unrounded, "percent" FROM {{formatted_shares}}
