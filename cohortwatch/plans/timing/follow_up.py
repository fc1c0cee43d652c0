"""Incidence rates, survival and prevalence over follow-up time. The day of the first dose is study day 1."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.functions.expressions import days_between_inclusive
from cohortwatch.operators.skew import skew_aware_join
from cohortwatch.plans.populations import (
    filter_coded_events,
    filter_followed_up,
    filter_cohort_members,
)
from cohortwatch.sources.workspace import checkpoint

DAYS_PER_YEAR = 365.25


def rates_per_100_years(subjects: DataFrame, records: DataFrame) -> DataFrame:
    """Compute incidence per 100 person-years by term and cohort. A subject is at risk until the term's first onset.

    Time at risk is the cohort's total follow-up minus affected subjects' follow-up after first onset,
    which avoids cross-joining unaffected subjects with every term.
    """
    roster = _follow_up_subjects(subjects)
    first_onsets = _onsets_in_window(roster, records).groupBy(
        "pt", "cohort", "subject_id"
    )
    first_onsets = first_onsets.agg(
        F.max(F.col("days_observed") - F.col("start_day")).alias("days_left")
    )
    term_totals = first_onsets.groupBy("pt", "cohort").agg(
        F.count("*").alias("n_subjects"), F.sum("days_left").alias("days_left")
    )
    cohort_totals = checkpoint(
        roster.groupBy("cohort").agg(F.sum("days_observed").alias("days"))
    )
    rates = skew_aware_join(term_totals, cohort_totals, "cohort", costly=True)
    rates = rates.selectExpr(
        "pt", "cohort", "n_subjects", "days - days_left AS days_at_risk"
    )
    return rates.withColumn(
        "rate", 100 * DAYS_PER_YEAR * F.col("n_subjects") / F.col("days_at_risk")
    )


def kaplan_meier_curve(subjects: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each cohort's Kaplan-Meier ``event_free`` survival curve, censoring subjects at last contact."""
    roster = _follow_up_subjects(subjects)
    first_onsets = (
        _onsets_in_window(roster, records)
        .groupBy("subject_id")
        .agg(F.min("start_day").alias("failed_on"))
    )
    outcomes = roster.join(first_onsets, "subject_id", "left")
    daily_counts = outcomes.groupBy(
        "cohort", F.coalesce("failed_on", "days_observed").alias("study_day")
    ).agg(
        F.count("failed_on").alias("n_failed"),
        F.count_if(F.isnull("failed_on")).alias("n_censored"),
    )
    cohort_window = Window.partitionBy("cohort")
    at_risk = F.sum(F.col("n_failed") + F.col("n_censored")).over(
        cohort_window.orderBy(F.desc("study_day"))
    )
    daily_counts = daily_counts.select(
        "cohort", "study_day", at_risk.alias("n_at_risk"), "n_failed", "n_censored"
    )
    conditional_survival = 1 - F.col("n_failed") / F.col("n_at_risk")
    return daily_counts.withColumn(
        "event_free",
        F.product(conditional_survival).over(cohort_window.orderBy("study_day")),
    )


def daily_prevalence(subjects: DataFrame, records: DataFrame) -> DataFrame:
    """Count subjects under observation, and those with an ongoing event, by cohort and study day.

    Only the days on which either count changes are shuffled. The days in between are forward-filled at the end.
    """
    roster = _follow_up_subjects(subjects)
    stack_aliases = "AS (day, observed, affected)"
    observed_deltas = roster.selectExpr(
        "cohort", f"stack(2, 1, 1, 0, days_observed + 1, -1, 0) {stack_aliases}"
    )
    affected_deltas = _affected_intervals(roster, records).selectExpr(
        "cohort", f"stack(2, first_day, 0, 1, last_day + 1, 0, -1) {stack_aliases}"
    )
    deltas = observed_deltas.union(affected_deltas).groupBy("cohort", "day")
    deltas = deltas.agg(
        F.sum("observed").alias("observed"), F.sum("affected").alias("affected")
    )
    day_window = Window.partitionBy("cohort").orderBy("day")
    running_totals = deltas.withColumns(
        {
            "n_observed": F.sum("observed").over(day_window),
            "n_affected": F.sum("affected").over(day_window),
            "next_day": F.lead("day").over(day_window),
        }
    )
    return running_totals.where("n_observed > 0").selectExpr(
        "cohort",
        "explode(sequence(day, next_day - 1)) AS study_day",
        "n_observed",
        "n_affected",
    )


def _follow_up_subjects(subjects: DataFrame) -> DataFrame:
    return filter_followed_up(filter_cohort_members(subjects)).select(
        "subject_id", "cohort", "first_dose_date", "days_observed"
    )


def _onsets(roster: DataFrame, records: DataFrame, *extra_columns: str) -> DataFrame:
    dated_events = (
        filter_coded_events(records)
        .where("start_date IS NOT NULL")
        .select("row_id", "subject_id", "start_date", *extra_columns)
    )
    return skew_aware_join(dated_events, roster, "subject_id").withColumn(
        "start_day", days_between_inclusive("first_dose_date", "start_date")
    )


def _onsets_in_window(roster: DataFrame, records: DataFrame) -> DataFrame:
    return _onsets(roster, records, "pt").where("start_day BETWEEN 1 AND days_observed")


def _affected_intervals(roster: DataFrame, records: DataFrame) -> DataFrame:
    """Return each subject's follow-up days with an ongoing event, as non-overlapping intervals.

    An event with no end date lasts until the end of follow-up; one that ends before it starts lasts one day.
    """
    end_day = F.greatest(
        "start_day", days_between_inclusive("first_dose_date", "end_date")
    )
    last_day = F.least(F.when(F.isnotnull("end_date"), end_day), "days_observed")
    intervals = _onsets(roster, records, "end_date").withColumns(
        {"first_day": F.greatest("start_day", F.lit(1)), "last_day": last_day}
    )
    longest_intervals = intervals.where("first_day <= last_day").groupBy(
        "subject_id", "cohort", "first_day"
    )
    longest_intervals = longest_intervals.agg(F.max("last_day").alias("last_day"))
    preceding_window = (
        Window.partitionBy("subject_id")
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_uncovered_day = F.greatest(
        "first_day", F.max("last_day").over(preceding_window) + 1
    )
    return longest_intervals.withColumn("first_day", first_uncovered_day).where(
        "first_day <= last_day"
    )
