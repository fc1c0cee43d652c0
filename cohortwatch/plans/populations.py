"""Analysis populations and record filters shared across analyses."""

from pyspark.sql import DataFrame

from cohortwatch.functions.cohorts import cohort_key, cohort_label, is_placebo
from cohortwatch.functions.expressions import days_between_inclusive
from cohortwatch.operators.skew import skew_aware_join


def pool_placebo(df: DataFrame) -> DataFrame:
    """Add ``cohort``, ``label`` and ``pooled``, pooling placebo rows from every dose group into one cohort.

    Cohorts are assigned per row, so a subject with mixed treatment assignments appears in two cohorts.
    """
    return df.withColumns(
        {"cohort": cohort_key(), "label": cohort_label(), "pooled": is_placebo()}
    )


def filter_cohort_members(df: DataFrame) -> DataFrame:
    """Return the records or subjects with a non-null cohort after :func:`pool_placebo`."""
    return pool_placebo(df).where("cohort IS NOT NULL")


def filter_coded_events(records: DataFrame) -> DataFrame:
    """Return records with a non-null term ``pt``, even if empty. The rest are placeholders for event-free subjects."""
    return records.where("pt IS NOT NULL")


def subject_terms(records: DataFrame) -> DataFrame:
    """Return the distinct ``(subject_id, pt)`` pairs, excluding nulls."""
    return (
        filter_coded_events(records)
        .where("subject_id IS NOT NULL")
        .select("subject_id", "pt")
        .distinct()
    )


def filter_dosed(subjects: DataFrame) -> DataFrame:
    return subjects.where("first_dose_date IS NOT NULL")


def filter_followed_up(subjects: DataFrame) -> DataFrame:
    """Return subjects with a valid follow-up period (first dose through last contact), adding ``days_observed``."""
    followed_up = subjects.where("first_dose_date <= last_contact_date")
    return followed_up.withColumn(
        "days_observed", days_between_inclusive("first_dose_date", "last_contact_date")
    )


def with_compound(df: DataFrame, studies: DataFrame) -> DataFrame:
    """Add each row's ``compound`` from ``studies``, dropping rows with no matching study."""
    return skew_aware_join(df, studies.select("study_id", "compound"), "study_id")
