"""Data quality checks that detect errors in the records and assess their impact on the report."""
