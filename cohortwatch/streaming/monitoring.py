"""Safety monitoring: serious case alerts, cohort stopping rules and follow-up tracking."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.functions.cohorts import PLACEBO_KEY
from cohortwatch.functions.flags import is_dose_limiting, is_fatal, is_serious
from cohortwatch.operators.skew import skew_aware_join
from cohortwatch.plans.populations import filter_cohort_members
from cohortwatch.sources.store import Store, Table
from cohortwatch.sources.workspace import checkpoint
from cohortwatch.streaming.sinks import (
    StoredStream,
    flag_first_occurrences,
    union_with_stored,
    with_running_counts,
)

ALERTS = Table("alerts")

SIGNALS = Table("signals", key=("study_id", "cohort"))
MONITORED_COHORTS = Table("watched_cohorts", key=SIGNALS.key)

FOLLOW_UPS = Table("follow_ups", key=("row_id", "share"))


def raise_alerts(records: DataFrame, studies: DataFrame, store: Store) -> StoredStream:
    """Append each serious or fatal case to ``ALERTS`` when it first arrives, enriched with its study's compound."""
    cases = records.where(is_serious() | is_fatal()).select(
        "study_id", "subject_id", "pt", "start_date"
    )
    compounds = studies.select("study_id", "compound")

    def process_batch(batch: DataFrame) -> dict[Table, DataFrame]:
        new_cases = (
            flag_first_occurrences(batch, cases.columns)
            .where("is_new")
            .select(*cases.columns)
        )
        return {
            ALERTS: skew_aware_join(
                checkpoint(new_cases), compounds, "study_id", "left"
            )
        }

    return StoredStream(with_running_counts(cases, cases.columns), store, process_batch)


def monitor_stopping_rule(
    records: DataFrame, store: Store, min_subjects: int = 2
) -> StoredStream:
    """Maintain ``SIGNALS``: dose cohorts where at least ``min_subjects`` had a related severe or serious event.

    The trigger is the record, in entry order, that brought the cohort to the threshold. A late record
    may move it earlier, but only the earliest ``min_subjects`` subjects can affect it. ``MONITORED_COHORTS``
    stores those and the subject count in one row per cohort, so per-batch reads do not grow with the record count.
    """
    cohort_key = list(SIGNALS.key)
    subject_key = [*SIGNALS.key, "subject_id"]
    is_qualifying = is_dose_limiting() & F.isnotnull("subject_id")
    events = filter_cohort_members(records).where(
        is_qualifying & (F.col("cohort") != PLACEBO_KEY)
    )
    events = events.select(
        *subject_key, F.struct("entered_at", "row_id", "subject_id").alias("entry")
    )

    def process_batch(batch: DataFrame) -> dict[Table, DataFrame]:
        deltas = flag_first_occurrences(
            batch, subject_key, earliest=F.array(F.min("entry"))
        )
        deltas = checkpoint(
            deltas.selectExpr(*cohort_key, "bigint(is_new) AS n_subjects", "earliest")
        )
        entries = union_with_stored(deltas, store, MONITORED_COHORTS).selectExpr(
            "*", "posexplode(earliest) AS (at, entry)"
        )
        subjects = entries.groupBy(*cohort_key, "entry.subject_id").agg(
            F.min("entry").alias("entry")
        )
        ranked = subjects.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy(*cohort_key).orderBy("entry")),
        )
        earliest = ranked.where(F.col("rank") <= min_subjects).groupBy(*cohort_key)
        earliest = earliest.agg(F.sort_array(F.collect_list("entry")).alias("earliest"))
        counts = (
            entries.where("at = 0")
            .groupBy(*cohort_key)
            .agg(F.sum("n_subjects").alias("n_subjects"))
        )
        monitored_cohorts = checkpoint(counts.join(earliest, cohort_key))
        trigger = F.get("earliest", min_subjects - 1)
        signals = monitored_cohorts.where(F.col("n_subjects") >= min_subjects).select(
            *cohort_key,
            "n_subjects",
            trigger.row_id.alias("trigger_row_id"),
            trigger.entered_at.alias("triggered_at"),
        )
        return {MONITORED_COHORTS: monitored_cohorts, SIGNALS: signals}

    return StoredStream(with_running_counts(events, subject_key), store, process_batch)


def track_follow_ups(
    records: DataFrame,
    changes: DataFrame,
    store: Store,
    within_hours: int = 360,
    n_salts: int = 8,
) -> StoredStream:
    """Maintain ``FOLLOW_UPS``: for each serious record, the changes made within ``within_hours`` of its entry.

    Either side may arrive first, with unbounded delay. A stream-stream outer join requires a watermark, so
    the ids and timestamps of both sides are held in keyed state instead, and a batch touches only the state
    of its own records. A record's changes are salted into ``n_salts`` buckets, a number that must not change
    when a stream is resumed; :func:`read_follow_ups` aggregates across the buckets.
    """
    entry = F.struct("study_id", "entered_at").alias("entry")
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1))).alias("share")
    serious_records = records.where(is_serious()).select("row_id", all_salts, entry)
    change = F.struct("change_id", "changed_at").alias("change")
    changes = changes.select(
        "row_id", F.pmod(F.hash("change_id"), F.lit(n_salts)).alias("share"), change
    )
    state = serious_records.unionByName(changes, allowMissingColumns=True).groupBy(
        *FOLLOW_UPS.key
    )
    state = state.agg(
        F.max("entry").alias("entry"), F.collect_set("change").alias("changes")
    )

    in_window = f"it.changed_at BETWEEN entry.entered_at AND entry.entered_at + INTERVAL {within_hours:d} HOURS"
    change_ids = F.expr(f"array_distinct(filter(changes, it -> {in_window}).change_id)")
    measures = [
        F.size(change_ids).cast("long").alias("n_follow_ups"),
        F.array_min(change_ids).alias("first_change_id"),
    ]
    follow_ups = state.where("entry IS NOT NULL").select(
        *FOLLOW_UPS.key, "entry.study_id", *measures
    )
    return StoredStream(
        follow_ups.where("share = 0 OR n_follow_ups > 0"),
        store,
        lambda batch: {FOLLOW_UPS: batch},
    )


def read_follow_ups(store: Store) -> DataFrame:
    """Read each serious record's ``n_follow_ups`` and ``first_change_id``, as stored by :func:`track_follow_ups`."""
    by_record = store.read(FOLLOW_UPS).groupBy("row_id", "study_id")
    return by_record.agg(
        F.sum("n_follow_ups").alias("n_follow_ups"),
        F.min("first_change_id").alias("first_change_id"),
    )
