PIVOT {{unpivot_flags}} ON cohort USING first(n) GROUP BY flag
