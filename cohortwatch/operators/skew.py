"""Skew-aware joins and group aggregates that avoid processing a large group in a single task.

These operators measure their inputs before choosing a plan, so an input may be evaluated more
than once. Pass table scans or checkpointed DataFrames rather than expensive computations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from cohortwatch import limits
from cohortwatch.functions.expressions import alias_columns
from cohortwatch.sources.workspace import checkpoint

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8

# Expected sample count for a group at the size limit, high enough that one twice as large is almost never missed.
_SAMPLES_PER_GROUP = 100

# More salt buckets than the cluster has tasks would only increase replication of the other side of the join.
_MAX_SALT_BUCKETS = 2**16


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size in bytes from the actual row count and value lengths."""
    size_exprs = [f"{_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)}L"]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            # A small number takes two characters as JSON and eight bytes in memory.
            size_exprs.append(
                f"coalesce(4L * octet_length(to_json(`{field.name}`)), 0)"
            )
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def fits_broadcast(df: DataFrame) -> bool:
    return measure_size_bytes(df) <= limits.MAX_BROADCAST_BYTES.of(df.sparkSession)


def fits_broadcast_by_stats(df: DataFrame) -> bool:
    """Check whether the size in Spark's plan statistics is within the broadcast threshold, without reading rows."""
    estimate = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimate)) <= limits.MAX_BROADCAST_BYTES.of(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df) else df


def ensure_parallelism(df: DataFrame, *by: str) -> DataFrame:
    """Repartition across all cores before expensive per-row work, unless there are already enough partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *by) if df.rdd.getNumPartitions() * 2 <= cores else df


def find_skewed_groups(df: DataFrame, by: Sequence[str]) -> DataFrame | None:
    """Return the groups that are too large for one task, or ``None`` if there are none.

    Each row has the group keys in the ``_large`` struct and the number of splits in ``_parts``. As in
    Spark's range partitioning, sizes are estimated from a sample to avoid shuffling every key. The
    estimates only affect the execution strategy; all rows are processed either way.
    """
    limit = limits.MAX_GROUP_ROWS.of(df.sparkSession)
    n_samples = min(_SAMPLES_PER_GROUP, limit)
    sampled_groups = (
        df.select(*by)
        .sample(fraction=n_samples / limit, seed=0)
        .groupBy(F.struct(*by).alias("_large"))
    )
    n_splits = F.least(F.ceil(F.count("*") / n_samples), F.lit(_MAX_SALT_BUCKETS))
    skewed_keys = checkpoint(
        sampled_groups.agg(n_splits.alias("_parts")).where("_parts > 1")
    )
    return None if skewed_keys.isEmpty() else broadcast_if_small(skewed_keys)


def split_skewed_groups(
    df: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the non-skewed rows and the skewed rows (or ``None``), as identified by :func:`find_skewed_groups`."""
    skewed_keys = find_skewed_groups(df, by)
    if skewed_keys is None:
        return df, None
    is_skewed = F.struct(*by) == F.col("_large")
    return df.join(skewed_keys, is_skewed, "left_anti"), df.join(
        skewed_keys, is_skewed, "left_semi"
    )


def repartition_by_row_count(
    df: DataFrame, by: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition on ``by``, scaling the partition count with ``n_rows`` to keep task sizes stable.

    Spark would size partitions by compressed bytes, which is a poor predictor of how much data a task produces.
    """
    spark = df.sparkSession
    return df.repartition(
        max(
            spark.sparkContext.defaultParallelism,
            n_rows // limits.ROWS_PER_TASK.of(spark) + 1,
        ),
        *by,
    )


def split_and_repartition_groups(
    df: DataFrame, by: Sequence[str], n_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Apply :func:`split_skewed_groups`, then :func:`repartition_by_row_count` to the non-skewed rows.

    Aggregations and windows over those rows need no further shuffle, as long as their keys include ``by``.
    """
    non_skewed, skewed = split_skewed_groups(df, by)
    return repartition_by_row_count(non_skewed, by, n_rows), skewed


def skew_aware_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Join ``facts``, whose join keys may be skewed, to a ``lookup`` table with few rows per key.

    A small lookup table is broadcast. Otherwise skewed keys are salted, and only their lookup rows
    are replicated to every salt bucket. The salt is a hash of the fact row's non-map columns, so it is
    deterministic across task retries; rows should differ in one of those columns, such as an id.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Set ``costly`` if ``facts`` is
    expensive to compute, so that it is checkpointed when skew detection is needed.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), join_keys, how)
    if costly:
        facts = checkpoint(facts)
    skewed_keys = find_skewed_groups(facts, join_keys)
    if skewed_keys is None:
        return facts.join(lookup, join_keys, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        flagged = df.join(skewed_keys, F.struct(*join_keys) == F.col("_large"), "left")
        return flagged.withColumn("_salt", salt).drop("_large", "_parts")

    hashable_cols = [name for name, dtype in facts.dtypes if "map<" not in dtype]
    fact_salt = F.when(F.col("_parts").isNull(), 0).otherwise(
        F.pmod(F.xxhash64(*hashable_cols), "_parts")
    )
    lookup_salts = F.expr("explode(sequence(0L, coalesce(_parts, 1) - 1))")
    return (
        add_salt(facts, fact_salt)
        .join(add_salt(lookup, lookup_salts), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def with_group_totals(df: DataFrame, by: Sequence[str], **totals: Column) -> DataFrame:
    """Add group-level aggregates to each row, like a window but without shuffling a whole group to one task."""
    keyed = df.withColumn("_group", F.struct(*by))
    return skew_aware_join(
        keyed, checkpoint(keyed.groupBy("_group").agg(*alias_columns(totals))), "_group"
    ).drop("_group")
