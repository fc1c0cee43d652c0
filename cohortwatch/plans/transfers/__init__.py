"""Parse, validate, load, compare and report on CSV transfers from external sponsors.

Transfers are represented by a ``files`` table with each file's ``header_text`` and a ``lines`` table with one
raw record per row. Both are either stored as tables or read by path with ``sources.csv_files.read_csv_files``.
"""
