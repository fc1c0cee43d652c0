"""Build the report's flat input from the subject roster and the event table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.operators.skew import skew_aware_join
from cohortwatch.plans.populations import filter_coded_events
from cohortwatch.sources.store import Table
from cohortwatch.sources.tables import EVENT_FIELDS, REPORT_COLUMNS, SUBJECT_FIELDS
from cohortwatch.sources.workspace import checkpoint

FLAT_INPUT = Table("flat_input")
UNENROLLED = Table("quarantine")


def build_flat_input(subjects: DataFrame, records: DataFrame) -> dict[Table, DataFrame]:
    """Build ``FLAT_INPUT``, and quarantine events whose subject is null or not on the roster in ``UNENROLLED``.

    The flat input has one row per event of an enrolled subject, and one row with a null term per
    event-free subject. Subject attributes always come from the roster, so no subject is in two cohorts
    or missing from a denominator.
    """
    joined = join_events(subjects.select("study_id", *SUBJECT_FIELDS), records)
    flat_input = joined.select("row_id", "study_id", *REPORT_COLUMNS)
    return {FLAT_INPUT: flat_input, UNENROLLED: unenrolled_events(subjects, records)}


def join_events(roster: DataFrame, records: DataFrame) -> DataFrame:
    """Left-join ``roster`` to coded events. Subjects without events get one row with null event columns."""
    events = filter_coded_events(records).select("row_id", "subject_id", *EVENT_FIELDS)
    event_free = roster.join(
        events.select("subject_id").distinct(), "subject_id", "left_anti"
    )
    return skew_aware_join(events, roster, "subject_id").unionByName(
        event_free, allowMissingColumns=True
    )


def unenrolled_events(subjects: DataFrame, records: DataFrame) -> DataFrame:
    """Return events whose subject is null or not on the roster. Unmatched ids are few, so events need no shuffle."""
    events = filter_coded_events(records)
    join_key = F.struct("subject_id").alias("_who")
    unmatched_ids = (
        events.select("subject_id").distinct().join(subjects, "subject_id", "left_anti")
    )
    return skew_aware_join(
        events.select("*", join_key),
        checkpoint(unmatched_ids.select(join_key)),
        "_who",
        "left_semi",
    ).drop("_who")
