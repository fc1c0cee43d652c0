"""External deliverables: periodic and expedited reports, submission datasets, and research data releases."""
