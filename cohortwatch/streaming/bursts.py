"""Sessionize each study's edits into bursts, using session windows whose state is evicted once they close.

Changes must arrive in ``received_at`` order, except for duplicates, which may arrive at any time. A change is on time
if it was received within a fixed delay of being made. That delay is also the watermark delay, so the watermark never
passes an on-time change that has yet to arrive, and lateness depends on the data rather than on batch boundaries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.plans.corrections.merging import is_deletion
from cohortwatch.sources.store import Store, Table, with_pushdown_filter
from cohortwatch.sources.workspace import checkpoint
from cohortwatch.streaming.sinks import StoredStream, read_state

CLOSED_BURSTS = Table("closed_bursts")
EXCLUDED_CHANGES = Table("set_aside")

SESSION_GAP_HOURS = 24
MAX_LATENESS_HOURS = 168

_MEASURES = ("first_at", "last_at", "n_changes", "n_deletes")


def track_bursts(
    changes: DataFrame,
    store: Store,
    gap_hours: int = SESSION_GAP_HOURS,
    lateness_hours: int = MAX_LATENESS_HOURS,
) -> StoredStream:
    """Append closed bursts to ``CLOSED_BURSTS``, and changes that are not on time to ``EXCLUDED_CHANGES``.

    Consecutive changes in a burst are at most ``gap_hours`` apart, and a burst closes once no on-time change can extend
    it. A change is excluded if it was received before it was made, or at least ``lateness_hours`` after. Changes are
    deduplicated before they are counted or stored.
    """
    is_on_time = F.expr(
        f"received_at >= changed_at AND received_at - changed_at < INTERVAL {lateness_hours:d} HOURS"
    )
    on_time = changes.where(is_on_time).select(
        "change_id", "study_id", "changed_at", is_deletion(), _event_time()
    )
    on_time = on_time.withWatermark("at", f"{lateness_hours:d} hours").dropDuplicates(
        ["change_id", "at"]
    )
    sessions = on_time.groupBy(
        "study_id", F.session_window("at", f"{gap_hours:d} hours")
    )
    measures = (
        F.min("changed_at"),
        F.max("changed_at"),
        F.count("*"),
        F.sum(F.col("is_deleted").cast("long")),
    )
    bursts = sessions.agg(
        *(measure.alias(name) for name, measure in zip(_MEASURES, measures))
    )
    bursts = bursts.select(F.struct("study_id", *_MEASURES).alias("burst"))
    excluded_stream = changes.where(~is_on_time).select(F.struct("*").alias("change"))

    def process_batch(batch: DataFrame) -> dict[Table, DataFrame]:
        batch = checkpoint(batch)
        excluded = batch.where("change IS NOT NULL").select("change.*")
        if not store.is_empty():
            # Duplicates share the same received_at, so filtering on it skips most stored files.
            stored = with_pushdown_filter(
                store.read(EXCLUDED_CHANGES), excluded, "received_at"
            )
            excluded = (
                excluded.distinct()
                .join(stored, "change_id", "left_anti")
                .select(*excluded.columns)
            )
        return {
            CLOSED_BURSTS: batch.where("burst IS NOT NULL").select("burst.*"),
            EXCLUDED_CHANGES: excluded.distinct(),
        }

    return StoredStream(
        bursts.unionByName(excluded_stream, allowMissingColumns=True),
        store,
        process_batch,
        mode="append",
    )


def read_open_bursts(store: Store) -> DataFrame:
    """Read the bursts that an on-time change could still extend from the state store of a caught-up stream."""
    state = read_state(store, "sessionWindowStateStoreSaveExec").select("value.*")
    measures = state.toDF(*state.columns[: -len(_MEASURES)], *_MEASURES)
    return checkpoint(measures.select("study_id", *_MEASURES))


def read_all_bursts(store: Store) -> DataFrame:
    return store.read(CLOSED_BURSTS).union(read_open_bursts(store))


def _event_time() -> Column:
    """Convert ``changed_at`` to a time-zone-independent event time, shifted forward since watermarks start in 1970."""
    return F.expr(
        "timestamp_seconds(CAST(changed_at - TIMESTAMP_NTZ '0000-01-01' AS DECIMAL(19, 6))) AS at"
    )
