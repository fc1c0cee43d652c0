"""Event onset and duration analyses.

Rows are aggregated to one per day before any window function is applied, so the date range bounds the
size of a window partition, however many records share its key.
"""
