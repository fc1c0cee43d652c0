"""Running counts. Each micro-batch upserts only the rows that it changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.expressions import alias_columns, sum_columns
from cohortwatch.functions.flags import DEFAULT_FLAGS, Flag, is_serious
from cohortwatch.operators.crosstab import with_all_margin
from cohortwatch.plans.populations import filter_coded_events, filter_cohort_members
from cohortwatch.plans.report.counts import filter_multi_subject_terms
from cohortwatch.sources.store import Store, Table
from cohortwatch.streaming.sinks import (
    StoredStream,
    flag_first_occurrences,
    merge_with_stored,
    with_running_counts,
)

OVERVIEW = Table("overview", key=("cohort",))
TERM_COUNTS = Table("term_counts", key=("pt", "cohort"))
WEEKS = Table("weeks", key=("study_id", "week_start"))


def maintain_overview(
    records: DataFrame, store: Store, flags: Sequence[Flag] = DEFAULT_FLAGS
) -> StoredStream:
    """Maintain ``OVERVIEW``: subject counts per cohort, in total and for each flag.

    Per-subject state is monotonic: the subject has been seen, a record has set a flag, or a record has
    violated an ``every_row`` flag. The first occurrence of each condition changes a count by one, so
    the cost of a batch does not grow with the number of subjects.
    """
    conditions = {
        flag.name: ~flag.matches() if flag.every_row else flag.matches()
        for flag in flags
    }
    first_seen = {
        "n_subjects": F.col("is_new").cast("long"),
        **{name: F.col(name).cast("long") for name in conditions},
    }
    delta_exprs = first_seen | {
        flag.name: first_seen["n_subjects"] - first_seen[flag.name]
        for flag in flags
        if flag.every_row
    }
    subject_key = ["cohort", "subject_id"]

    def process_batch(batch: DataFrame) -> dict[Table, DataFrame]:
        deltas = flag_first_occurrences(batch, subject_key, conditions).select(
            "cohort", *alias_columns(delta_exprs)
        )
        return {
            OVERVIEW: merge_with_stored(
                with_all_margin(deltas), store, OVERVIEW, sum_columns(delta_exprs)
            )
        }

    return StoredStream(
        with_running_counts(filter_cohort_members(records), subject_key, conditions),
        store,
        process_batch,
    )


def maintain_term_counts(records: DataFrame, store: Store) -> StoredStream:
    """Maintain ``TERM_COUNTS`` for all terms, so that a term's earlier events are included once it becomes common."""
    events = filter_coded_events(filter_cohort_members(records)).selectExpr(
        "pt", "cohort", "subject_id AS least_subject"
    )
    agg_exprs = [
        *sum_columns(["n_subjects", "n_events"]),
        F.min("least_subject").alias("least_subject"),
    ]

    def process_batch(batch: DataFrame) -> dict[Table, DataFrame]:
        deltas = flag_first_occurrences(batch, events.columns).selectExpr(
            "*", "bigint(is_new) n_subjects", "n_rows n_events"
        )
        return {TERM_COUNTS: merge_with_stored(deltas, store, TERM_COUNTS, agg_exprs)}

    return StoredStream(
        with_running_counts(events, events.columns), store, process_batch
    )


def read_common_term_counts(store: Store) -> DataFrame:
    """Read the stored counts for terms reported by at least two subjects."""
    return filter_multi_subject_terms(store.read(TERM_COUNTS))


def maintain_weekly_events(
    records: DataFrame, store: Store, late_after_days: int = 30
) -> StoredStream:
    """Maintain ``WEEKS``: event counts per study and onset week (starting Monday), including all late arrivals."""
    week_start = F.date_sub("start_date", F.weekday("start_date")).alias("week_start")
    is_late = F.datediff(F.to_date("entered_at"), "start_date") > late_after_days
    weekly_counts = (
        filter_coded_events(records)
        .where("start_date IS NOT NULL")
        .groupBy("study_id", week_start)
    )
    weekly_counts = weekly_counts.agg(
        F.count("*").alias("n_events"),
        F.count_if(is_serious()).alias("n_serious"),
        F.count_if(is_late).alias("n_late"),
    )
    return StoredStream(weekly_counts, store, lambda batch: {WEEKS: batch})
