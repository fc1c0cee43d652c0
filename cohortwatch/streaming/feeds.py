"""Streaming sources over directories of Parquet files, with explicit schemas."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.functions.expressions import nested_literal
from cohortwatch.plans.corrections.arrivals import (
    compute_arrival_cutoffs,
    split_at_cutoffs,
)
from cohortwatch.sources.store import Store, Table
from cohortwatch.sources.tables import FEED_FIELDS, read_table, table_path
from cohortwatch.sources.workspace import escape_glob

BATCH_BYTES = 64 * 2**30

# Even a small table is replayed in about this many micro-batches.
REPLAY_BATCHES = 3

_NO_LIMIT = 2**62
_REPLAY_SPLITS = Table("cuts")


def read_feed(
    spark: SparkSession,
    source_dir: str,
    table: str,
    columns: Sequence[str] | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream existing and new files from ``source_dir``, using the schema of the input table named ``table``.

    Each micro-batch reads files totalling at most ``batch_bytes``, or a single larger file.
    """
    fields = FEED_FIELDS[table]
    schema = ", ".join(f"{name} {fields[name]}" for name in columns or fields)
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(source_dir)
    )


def replay(
    data_dir: str, table: str, store: Store, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replay a static table as a stream of several micro-batches, to backfill a new ``store``.

    A table with enough files is read in place. Otherwise it is first split into more files, once, in a
    landing directory under the store, where a resumed stream reuses them.
    """
    spark = store.spark
    source_dir = table_path(data_dir, table)
    landing = Store(spark, f"{store.path}/feeds/{table}")
    if landing.is_empty() and _files_and_bytes(spark, source_dir)[0] < REPLAY_BATCHES:
        source_df = read_table(spark, data_dir, table)
        split_table = Table(
            table,
            options=(
                ("maxRecordsPerFile", math.ceil(source_df.count() / REPLAY_BATCHES)),
            ),
        )
        landing.replace(
            {split_table: source_df.select(*(columns or FEED_FIELDS[table]))}
        )
    if not landing.is_empty():
        source_dir = landing.newest_folder(Table(table))
    # Batches read whole files, so allow some headroom over an even split.
    bytes_per_batch = (
        int(1.2 * _files_and_bytes(spark, source_dir)[1] / REPLAY_BATCHES) + 1
    )
    return read_feed(
        spark, source_dir, table, columns, min(bytes_per_batch, BATCH_BYTES)
    )


def replay_by_arrival(data_dir: str, table: str, store: Store) -> Iterator[DataFrame]:
    """Replay a static table in ``received_at`` order, yielding the same stream each time a new split lands.

    Spark orders files only by modification time, so the caller must catch up before the next split is written.
    Split boundaries are persisted up front, so files left by an interrupted write are only ever read together with
    the complete split.
    """
    spark = store.spark
    changes = read_table(store.spark, data_dir, table)
    cutoff_store, landing = (
        Store(spark, f"{store.path}/feeds/{table}{suffix}") for suffix in ("-cuts", "")
    )
    if cutoff_store.is_empty():
        n_bytes = _files_and_bytes(spark, table_path(data_dir, table))[1]
        cutoffs = compute_arrival_cutoffs(
            changes, max(REPLAY_BATCHES, math.ceil(n_bytes / BATCH_BYTES))
        )
        cutoff_store.replace(
            {
                _REPLAY_SPLITS: spark.range(1, numPartitions=1).select(
                    nested_literal(cutoffs, "array<string>").alias("cuts")
                )
            }
        )
    feed = read_feed(
        spark, f"{escape_glob(landing.path)}/*/{table}", table, batch_bytes=_NO_LIMIT
    )
    pending_batches = split_at_cutoffs(
        changes, cutoff_store.read(_REPLAY_SPLITS).first().cuts
    )[len(landing.commits()) :]
    for batch in pending_batches:
        landing.add({Table(table): batch}, "delivery")
        yield feed
    if not pending_batches:
        yield feed


def _files_and_bytes(spark: SparkSession, path: str) -> tuple[int, int]:
    return (
        spark.read.load(path, "binaryFile")
        .selectExpr("count(*)", "coalesce(sum(length), 0)")
        .first()
    )
