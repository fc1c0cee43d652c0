"""Expressions for subject attributes and event timing relative to treatment."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwatch.functions.expressions import normalize_text

DAYS_AFTER_LAST_DOSE = 30


def normalized_sex() -> Column:
    """Normalize ``sex`` to "F" or "M", ignoring case and surrounding spaces. Other values become null."""
    return F.when(normalize_text("sex") == "f", "F").when(
        normalize_text("sex") == "m", "M"
    )


def study_day(date: Column | str) -> Column:
    """Return the study day: 1 on ``first_dose_date`` and -1 on the day before. There is no day 0."""
    days = F.datediff(date, "first_dose_date")
    return F.when(days >= 0, days + 1).otherwise(days)


def is_treatment_emergent(days_after_last_dose: int = DAYS_AFTER_LAST_DOSE) -> Column:
    """Check whether an event started between the first dose and ``days_after_last_dose`` after the last, inclusive.

    For dosed subjects, a null last dose date leaves the window open-ended, and an event with a null
    start date counts as treatment-emergent. Returns false for undosed subjects and is never null.
    """
    after_window = F.datediff("start_date", "last_dose_date") > days_after_last_dose
    outside_window = (F.col("start_date") < F.col("first_dose_date")) | after_window
    return F.isnotnull("first_dose_date") & ~outside_window.eqNullSafe(True)
