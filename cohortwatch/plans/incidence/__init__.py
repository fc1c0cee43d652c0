"""Additional incidence tables by category, severity, organ class, basket, study and compound."""
