"""Treatment risk analyses per term: placebo contrasts, hypothesis tests and dose response."""
