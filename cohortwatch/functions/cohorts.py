"""Expressions for assigning rows to cohorts and counting distinct subjects."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key and label of the pooled placebo cohort, and the label for the total across all cohorts.
PLACEBO_KEY = "0"
PLACEBO_LABEL = "Placebo"
ALL = "All"


def is_placebo() -> Column:
    """Whether ``treatment_assignment`` is "placebo" in any case. Nothing is trimmed; never null."""
    return F.expr("lower(treatment_assignment) <=> 'placebo'")


def cohort_key() -> Column:
    """Return ``group_number`` as a string, pooling placebo rows from all groups under one key."""
    return F.when(is_placebo(), PLACEBO_KEY).otherwise(
        F.expr("CAST(group_number AS STRING)")
    )


def cohort_label() -> Column:
    """Return the display label for :func:`cohort_key`."""
    return F.when(is_placebo(), PLACEBO_LABEL).otherwise(
        F.expr("CAST(group_label AS STRING)")
    )


def count_subjects() -> Column:
    """Return an aggregate that counts distinct ``subject_id`` values, treating all nulls as one subject."""
    return F.expr("count(DISTINCT subject_id) + int(count_if(subject_id IS NULL) > 0)")
