"""Temporal analysis jobs over the ``ae_records`` and ``subjects`` tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.plans.timing import durations, follow_up, sequences
from cohortwatch.sources.tables import read_table, read_tables


def exposure_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's incidence per 100 subject-years, making cohorts with unequal follow-up comparable."""
    return follow_up.rates_per_100_years(
        *read_tables(spark, data_dir, "subjects", "ae_records")
    )


def time_to_first_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cohort's daily event-free proportion (Kaplan-Meier), censoring at the end of follow-up."""
    return follow_up.kaplan_meier_curve(
        *read_tables(spark, data_dir, "subjects", "ae_records")
    )


def daily_event_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subjects under observation and subjects with an ongoing event, per cohort and study day."""
    return follow_up.daily_prevalence(
        *read_tables(spark, data_dir, "subjects", "ae_records")
    )


def event_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping or adjacent records into episodes, per subject and term."""
    return durations.merge_into_episodes(read_table(spark, data_dir, "ae_records"))


def event_duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize event durations per term and cohort."""
    return durations.duration_summary(read_table(spark, data_dir, "ae_records"))


def serious_event_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each serious event to the subject's most recent prior event, with the days between their onsets."""
    return sequences.find_preceding_events(read_table(spark, data_dir, "ae_records"))


def concurrent_term_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of concurrent terms, with their subject counts and days of overlap."""
    return sequences.concurrent_terms(
        *read_tables(spark, data_dir, "subjects", "ae_records")
    )
