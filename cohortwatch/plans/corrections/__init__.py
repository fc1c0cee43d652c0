"""Late-arriving corrections: change feed merges, audit history and incremental count refreshes.

Each change contains the full post-change record. For each ``row_id``, the highest ``change_id`` takes
precedence regardless of event or arrival time, and rows with the same ``change_id`` are duplicates.
"""
