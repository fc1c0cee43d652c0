UNPIVOT {{flag_counts}} ON COLUMNS(* EXCLUDE (cohort)) INTO NAME flag VALUE n
