"""Exactly-once writes of streaming micro-batches to a store."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortwatch.functions.expressions import alias_columns, sum_columns
from cohortwatch.operators.skew import broadcast_if_small
from cohortwatch.sources.store import Store, Table
from cohortwatch.sources.workspace import checkpoint, is_local_mode

Update = Callable[[DataFrame], Mapping[Table, DataFrame]]

_ROWS, _IS_TALLY = "_rows", "_is_tally"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StoredStream:
    """A stream of new or changed ``rows`` that commits ``update(batch)`` to ``store`` for each micro-batch.

    On restart, Spark replays the in-flight batch. Commits are labelled with their batch id, so a batch
    that was already committed is not written again.
    """

    rows: DataFrame
    store: Store
    update: Update
    mode: str = "update"

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query. Keyword arguments such as ``processingTime`` go to ``DataStreamWriter.trigger``."""
        writer = self.rows.writeStream.outputMode(self.mode).foreachBatch(self._commit)
        if trigger:
            writer = writer.trigger(**trigger)
        with _state_defaults(self.rows.sparkSession):
            return writer.start(checkpointLocation=_checkpoint_location(self.store))

    def catch_up(self) -> None:
        """Process all available data in micro-batches, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        with self.store.updating():
            if any(commit.label == label for commit in self.store.commits()):
                # Already committed, but the batch must still be consumed for the streaming state to advance.
                batch.write.format("noop").mode("append").save()
            else:
                self.store.add(self.update(batch), label)


def read_state(store: Store, operator_name: str) -> DataFrame:
    """Read the named operator's ``key`` and ``value`` state, as of the last batch of the store's stream."""
    checkpoint_dir = _checkpoint_location(store)
    reader = store.spark.read
    metadata = (
        reader.load(checkpoint_dir, "state-metadata")
        .where(F.col("operatorName") == operator_name)
        .first()
    )
    return reader.load(checkpoint_dir, "statestore", operatorId=metadata.operatorId)


def _checkpoint_location(store: Store) -> str:
    return f"{store.path}/progress"


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query retains the settings it starts with.

    Without a watermark state is unbounded, so it is kept on disk rather than on the heap. Every state
    partition is committed in every batch, so the default is one partition per core; a cluster may still
    scale up, so it gets at least Spark's default number.
    """
    min_partitions = (
        1
        if is_local_mode(spark)
        else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        "spark.sql.shuffle.partitions": str(
            max(spark.sparkContext.defaultParallelism, min_partitions)
        ),
    }
    unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def with_running_counts(
    stream: DataFrame,
    keys: Sequence[str],
    conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Union the stream's rows with each updated group's running counts, in total and per condition.

    The counts are held in streaming state; pass each batch of the result to :func:`flag_first_occurrences`.
    Unlike ``dropDuplicates``, neither function shuffles all duplicates of a row to a single task.
    """
    indicators = {_ROWS: F.lit(True), **(conditions or {})}
    flagged = stream.withColumns(
        {name: condition.cast("long") for name, condition in indicators.items()}
    )
    running_counts = (
        flagged.groupBy(*keys)
        .agg(*sum_columns(indicators))
        .withColumn(_IS_TALLY, F.lit(True))
    )
    return running_counts.unionByName(
        flagged.withColumn(_IS_TALLY, F.lit(False)), allowMissingColumns=True
    )


def flag_first_occurrences(
    batch: DataFrame,
    keys: Sequence[str],
    conditions: Iterable[str] = (),
    **extra_aggs: Column,
) -> DataFrame:
    """Return ``n_rows``, ``is_new`` and a first-occurrence flag per condition for each group in ``batch``.

    ``batch`` must come from :func:`with_running_counts`. A group or condition is new if the batch's rows account
    for its entire running count. ``extra_aggs`` are additional aggregates to compute.
    """

    def is_first(name: str) -> Column:
        return F.expr(f"sum({name}) > 0 AND sum(IF({_IS_TALLY}, {name}, -{name})) = 0")

    agg_exprs = {
        "n_rows": F.count_if(~F.col(_IS_TALLY)),
        "is_new": is_first(_ROWS),
        **{name: is_first(name) for name in conditions},
    }
    return batch.groupBy(*keys).agg(*alias_columns(agg_exprs | extra_aggs))


def merge_with_stored(
    updates: DataFrame, store: Store, table: Table, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Return the new row of ``table`` for each key in ``updates``, merged with the stored row using ``agg_exprs``."""
    updates = updates.groupBy(*table.key).agg(*agg_exprs)
    if store.is_empty():
        return updates
    return (
        union_with_stored(checkpoint(updates), store, table)
        .groupBy(*table.key)
        .agg(*agg_exprs)
    )


def union_with_stored(updates: DataFrame, store: Store, table: Table) -> DataFrame:
    """Union ``updates`` with the stored rows of ``table`` that have a matching key."""
    if store.is_empty():
        return updates
    stored = store.read(table)
    return stored.join(
        broadcast_if_small(updates.select(*table.key)), list(table.key), "left_semi"
    ).unionByName(updates)
