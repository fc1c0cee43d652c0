"""I/O for input tables, raw CSV files, stored results and shared scratch space."""
