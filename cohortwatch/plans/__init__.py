"""Batch jobs, organised by subject area.

Each area's modules contain DataFrame transformations. ``jobs.py`` applies them to the tables in a
data directory, and ``sql/`` defines each job's expected output in plain DuckDB SQL.
"""
