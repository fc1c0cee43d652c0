"""Temporal relationships between a subject's events: preceding events and concurrent terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.flags import is_serious
from cohortwatch.operators.asof import asof_join
from cohortwatch.operators.intervals import overlapping_pairs
from cohortwatch.operators.skew import skew_aware_join
from cohortwatch.plans.populations import filter_coded_events, filter_followed_up
from cohortwatch.plans.timing.durations import merge_into_episodes
from cohortwatch.sources.workspace import stage


def find_preceding_events(records: DataFrame) -> DataFrame:
    """As-of join each serious record to the subject's latest event that started on an earlier day, in any study.

    The prior-event columns are null if there is no match, and same-day ties go to the highest ``row_id``.
    ``prior_running`` is true unless the prior event ended before the serious one started. Records with a
    null subject or start date never match on either side of the join.
    """
    serious_events = records.where(is_serious()).select(
        "row_id", "study_id", "subject_id", "pt", "start_date"
    )
    candidates = filter_coded_events(records).select(
        "subject_id", "start_date", "row_id", "pt", "severity_label", "end_date"
    )
    return asof_join(
        serious_events, candidates, ["subject_id"], "start_date", "prior", strict=True
    ).selectExpr(
        *serious_events.columns,
        "prior.row_id AS prior_row_id",
        "prior.pt AS prior_pt",
        "prior.severity_label AS prior_severity",
        "datediff(start_date, prior.start_date) AS gap_days",
        "IF(prior IS NULL, NULL, prior.end_date IS NULL OR prior.end_date >= start_date) AS prior_running",
    )


def concurrent_terms(subjects: DataFrame, records: DataFrame) -> DataFrame:
    """For each pair of terms, summarize the intervals during follow-up in which a subject had both ongoing.

    Records first go through :func:`merge_into_episodes`, so each overlap is one maximal interval and duplicate
    or split records do not affect the result.
    """
    follow_up = filter_followed_up(subjects).select(
        "subject_id", "first_dose_date", "last_contact_date"
    )
    episodes = merge_into_episodes(records).select(
        "subject_id", "pt", "first_day", "last_day"
    )
    observed = skew_aware_join(
        episodes, follow_up, "subject_id", costly=True
    ).selectExpr(
        "subject_id",
        "pt",
        "unix_date(greatest(first_day, first_dose_date)) AS first",
        "unix_date(least(last_day, last_contact_date)) AS last",
    )
    overlaps = overlapping_pairs(
        stage(observed.where("first <= last")), ["subject_id"], unique="pt"
    ).selectExpr(
        "least(a.pt, b.pt) AS pt_a",
        "greatest(a.pt, b.pt) AS pt_b",
        "subject_id",
        "last - first + 1 AS days",
    )
    return overlaps.groupBy("pt_a", "pt_b").agg(
        F.count("*").alias("n_spells"),
        F.count_distinct("subject_id").alias("n_subjects"),
        F.sum("days").alias("n_days"),
        F.max("days").alias("longest_days"),
    )
