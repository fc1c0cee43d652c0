"""Maximum tolerated dose selection for each study, based on early dose-limiting toxicities (DLTs)."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.expressions import days_between_inclusive, finite_or_null
from cohortwatch.functions.flags import is_dose_limiting
from cohortwatch.operators.isotonic import with_isotonic_rates
from cohortwatch.operators.skew import skew_aware_join, with_group_totals
from cohortwatch.plans.populations import filter_dosed
from cohortwatch.sources.workspace import checkpoint


def toxicity_by_dose(
    subjects: DataFrame, records: DataFrame, window_days: int = 28
) -> DataFrame:
    """Count evaluable subjects (``n_evaluable``) and those with a DLT (``n_toxic``) by study and finite positive dose.

    A subject has a DLT if a dose-limiting record starts within their first ``window_days``. They are evaluable if they
    have a DLT or were followed up for the whole window.
    """
    treated = filter_dosed(subjects).where(finite_or_null("dose_mg") > 0)
    dlt_events = records.where(is_dose_limiting()).select(
        "row_id", "subject_id", "start_date"
    )
    onsets = skew_aware_join(
        dlt_events, treated.select("subject_id", "first_dose_date"), "subject_id"
    )
    early_onsets = onsets.where(
        days_between_inclusive("first_dose_date", "start_date").between(1, window_days)
    )
    flagged = treated.join(
        early_onsets.selectExpr("subject_id", "true AS toxic").distinct(),
        "subject_id",
        "left",
    )
    evaluable = flagged.where(
        F.col("toxic")
        | (
            days_between_inclusive("first_dose_date", "last_contact_date")
            >= window_days
        )
    )
    by_dose = evaluable.groupBy("study_id", "dose_mg")
    return by_dose.agg(
        F.count("*").alias("n_evaluable"), F.count("toxic").alias("n_toxic")
    )


def select_doses(
    doses: DataFrame, max_rate: Fraction = Fraction(1, 4), min_evaluable: int = 3
) -> DataFrame:
    """Add an isotonic (non-decreasing in dose) ``fitted_rate`` and ``is_selected`` to :func:`toxicity_by_dose` output.

    ``is_selected`` marks each study's highest dose, if any, with at least ``min_evaluable`` subjects and a fitted rate
    of at most ``max_rate``. Rates are compared as exact fractions.
    """
    fitted = checkpoint(
        with_isotonic_rates(
            checkpoint(doses), ["study_id"], "dose_mg", "n_toxic", "n_evaluable"
        )
    )
    toxic = F.col("pooled.successes")
    evaluable = F.col("pooled.trials")
    is_tolerated = (toxic * max_rate.denominator <= evaluable * max_rate.numerator) & (
        fitted.n_evaluable >= min_evaluable
    )
    with_max_dose = with_group_totals(
        fitted, ["study_id"], highest=F.max(F.when(is_tolerated, F.col("dose_mg")))
    )
    is_selected = F.col("dose_mg").eqNullSafe(F.col("highest")).alias("is_selected")
    return with_max_dose.select(
        *doses.columns, (toxic / evaluable).alias("fitted_rate"), is_selected
    )
