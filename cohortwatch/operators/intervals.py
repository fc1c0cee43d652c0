"""Overlap joins on integer intervals, such as day ranges, implemented as binned equi-joins.

Two intervals overlap if and only if one starts within the other, so each pair is matched once, in the bin of the
later start. Each interval uses the smallest bin width that covers its length, so it spans at most two bins and long
or open-ended intervals are not heavily replicated. Skewed bins are split into tiles that run in separate tasks.

Intervals are defined by the inclusive bounds ``first`` and ``last``. A null ``last`` means open-ended. Rows with a
null join key, a null ``first`` or ``last < first`` never match. Inputs are evaluated more than once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch import limits
from cohortwatch.operators.skew import broadcast_if_small
from cohortwatch.sources.workspace import checkpoint

# Bin widths start at 2**6 and grow by a factor of 2**3 per level.
_LEAST_BITS, _STEP_BITS, _MOST_BITS = 6, 3, 63
_MAX_LONG = 2**63 - 1


def overlap_join(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join overlapping intervals on ``by``, returning the rows as structs ``a`` and ``b`` with their intersection."""
    swapped = (
        _join_starts_within_spans(right, left, by)
        .where("a.first < b.first")
        .selectExpr(*by, "b AS a", "a AS b")
    )
    return _with_intersection(_join_starts_within_spans(left, right, by).union(swapped))


def overlapping_pairs(
    intervals: DataFrame, by: Sequence[str], unique: str
) -> DataFrame:
    """Self-join ``intervals`` as in :func:`overlap_join`, returning each pair of distinct rows once.

    The ``unique`` column must break ties between rows with the same key and start.
    """
    a_precedes_b = f"a.first < b.first OR a.`{unique}` < b.`{unique}`"
    return _with_intersection(
        _join_starts_within_spans(intervals, intervals, by).where(a_precedes_b)
    )


def _with_intersection(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "*", "greatest(a.first, b.first) AS first", "least(a.last, b.last) AS last"
    )


def _join_starts_within_spans(
    spans: DataFrame, starts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each row ``a`` of ``spans`` to every row ``b`` of ``starts`` that starts within it."""
    spark = spans.sparkSession
    bin_keys = [*by, "_bits", "_bin"]
    spans, starts = _as_struct(spans, by, "a"), _as_struct(starts, by, "b")
    end = f"coalesce(bigint(a.last), {_MAX_LONG})"
    n_steps = f"ceil(log2(double({end}) - a.first + 1) / {_STEP_BITS})"
    spans = spans.selectExpr(
        "*",
        f"int(least(greatest({_STEP_BITS} * {n_steps}, {_LEAST_BITS}), {_MOST_BITS})) _bits",
    )
    spans = spans.selectExpr(
        "*", f"explode(sequence(bigint(a.first) >> _bits, {end} >> _bits)) AS _bin"
    )
    bin_bits = spans.agg(F.collect_set("_bits")).first()[0] or [_LEAST_BITS]
    starts = starts.withColumn("_bits", F.explode(F.lit(bin_bits))).withColumn(
        "_bin", F.expr("bigint(b.first) >> _bits")
    )

    n_tiles = F.ceil(F.count("*") / limits.MAX_TILE_MEMBERS.of(spark)).alias("_n_tiles")
    skewed_bins = broadcast_if_small(
        checkpoint(starts.groupBy(*bin_keys).agg(n_tiles).where("_n_tiles > 1"))
    )
    starts = starts.join(skewed_bins, bin_keys, "left").selectExpr(
        *bin_keys, "b", "pmod(xxhash64(b), nvl(_n_tiles, 1)) AS _tile"
    )
    spans = spans.join(skewed_bins, bin_keys, "left").selectExpr(
        *bin_keys, "a", "explode(sequence(0, nvl(_n_tiles, 1) - 1)) _tile"
    )
    # Set the partition count explicitly, or Spark would coalesce small inputs that produce many pairs.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spans, starts = (
        df.repartition(n_partitions, *bin_keys, "_tile") for df in (spans, starts)
    )
    return (
        spans.join(starts, [*bin_keys, "_tile"])
        .where(f"b.first BETWEEN a.first AND {end}")
        .select(*by, "a", "b")
    )


def _as_struct(intervals: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    valid_intervals = intervals.dropna(subset=[*by, "first"]).where(
        "last IS NULL OR first <= last"
    )
    return valid_intervals.select(*by, F.struct("*").alias(name))
