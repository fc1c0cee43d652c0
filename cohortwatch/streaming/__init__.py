"""Streaming queries that update results incrementally as records, corrections and CSV lines arrive.

Safety data can arrive months late and must still be counted, so late rows are never dropped. Only
``bursts`` uses a watermark, and it routes late rows to a separate table.
Each function takes streaming DataFrames and a store, and returns a ``StoredStream`` for the caller to
start. Restarting it on the same store resumes from its checkpoint.
"""
