"""Row numbers and running values over groups of any size, up to the whole table.

A Spark window processes each group in a single task, so it is applied directly only to non-skewed groups.
Skewed groups are range-partitioned into sorted blocks. Each block is processed independently, and its
results are combined with one-row summaries of the other blocks.
"""

import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortwatch import limits
from cohortwatch.functions.expressions import nested_literal, alias_columns
from cohortwatch.operators.skew import (
    broadcast_if_small,
    skew_aware_join,
    split_skewed_groups,
)
from cohortwatch.sources.workspace import checkpoint

BLOCK_COLUMN = "_block"
POSITION_COLUMN = "_position"

SortOrder = Sequence[Column | str]


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function that can be evaluated block by block.

    ``summary`` aggregates a block to one value, ``carry`` derives a carry-over value from the other
    blocks' summaries, and ``merge`` combines that value with the block-local result of ``within``.
    """

    within: Column
    summary: Column
    carry: Callable[[str, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def running_total(value: Column) -> BlockWindowFunction:
    """Return the cumulative sum of ``value``, including the current row. ``value`` must not be null."""
    return BlockWindowFunction(
        F.sum(value),
        F.sum(value),
        _over_preceding_blocks(F.sum),
        lambda local, carry: local + F.zeroifnull(carry),
    )


def running_min(value: Column) -> BlockWindowFunction:
    return BlockWindowFunction(
        F.min(value), F.min(value), _over_preceding_blocks(F.min), F.least
    )


def running_max(value: Column) -> BlockWindowFunction:
    return BlockWindowFunction(
        F.max(value), F.max(value), _over_preceding_blocks(F.max), F.greatest
    )


def previous_row(*columns: str) -> BlockWindowFunction:
    """Return a struct of ``columns`` from the previous row, or null for a group's first row."""
    row = F.struct(*columns)
    return BlockWindowFunction(
        F.lag(row),
        F.max_by(row, POSITION_COLUMN),
        lambda name, window: F.lag(name).over(window),
        F.coalesce,
    )


def next_row(*columns: str) -> BlockWindowFunction:
    """Return a struct of ``columns`` from the next row, or null for a group's last row."""
    row = F.struct(*columns)
    return BlockWindowFunction(
        F.lead(row),
        F.min_by(row, POSITION_COLUMN),
        lambda name, window: F.lead(name).over(window),
        F.coalesce,
    )


def _over_preceding_blocks(
    aggregate: Callable[[str], Column],
) -> Callable[[str, WindowSpec], Column]:
    return lambda name, window: aggregate(name).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def number_rows(
    df: DataFrame,
    order: SortOrder,
    by: Sequence[str] = (),
    name: str = "row_no",
    largest_group: float = math.inf,
) -> DataFrame:
    """Add a 1-based bigint row number within each ``by`` group. ``order`` should have no ties.

    Without ``by``, the whole table is numbered with a single shuffle and returned sorted.
    Pass the ``largest_group`` size, if known, to skip skew detection when it is within the group size limit.
    """
    if not by:
        return _number_rows_globally(_sort_into_blocks(df, order), name)
    within_limit = largest_group <= limits.MAX_GROUP_ROWS.of(df.sparkSession)
    non_skewed, skewed = (df, None) if within_limit else split_skewed_groups(df, by)
    numbered = non_skewed.withColumn(
        name, F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("long")
    )
    if skewed is None:
        return numbered
    return numbered.unionByName(
        _number_rows_by_group(_sort_into_blocks(skewed, [*by, *order]), by, name)
    )


def with_running_values(
    df: DataFrame,
    order: SortOrder,
    by: Sequence[str] = (),
    **columns: BlockWindowFunction,
) -> DataFrame:
    """Add running values over each ``by`` group. ``order`` must have no ties."""
    if not by:
        return apply_window_across_blocks(
            _sort_into_blocks(df, order), by, **columns
        ).drop(BLOCK_COLUMN, POSITION_COLUMN)
    non_skewed, skewed = split_skewed_groups(df, by)
    group_window = Window.partitionBy(*by).orderBy(*order)
    result = non_skewed.withColumns(
        {name: func.within.over(group_window) for name, func in columns.items()}
    )
    if skewed is None:
        return result
    blocks = _sort_into_blocks(skewed, [*by, *order])
    return result.unionByName(
        apply_window_across_blocks(blocks, by, **columns).drop(
            BLOCK_COLUMN, POSITION_COLUMN
        )
    )


def apply_window_across_blocks(
    blocks: DataFrame, by: Sequence[str], **columns: BlockWindowFunction
) -> DataFrame:
    """Add running values over rows ordered by ``BLOCK_COLUMN``, then ``POSITION_COLUMN``."""
    keyed = blocks.withColumn("_group", F.struct(*by) if by else F.lit(0))
    carry_funcs = {f"_carried_{name}": func for name, func in columns.items()}
    summaries = keyed.groupBy("_group", BLOCK_COLUMN).agg(
        *alias_columns({name: func.summary for name, func in carry_funcs.items()})
    )
    # This window processes only one row per block, regardless of group size.
    group_window = Window.partitionBy("_group").orderBy(BLOCK_COLUMN)
    carries = checkpoint(summaries).withColumns(
        {name: func.carry(name, group_window) for name, func in carry_funcs.items()}
    )
    block_window = Window.partitionBy(*by, BLOCK_COLUMN).orderBy(POSITION_COLUMN)
    results = {
        name: func.merge(func.within.over(block_window), F.col(f"_carried_{name}"))
        for name, func in columns.items()
    }
    return (
        keyed.join(broadcast_if_small(carries), ["_group", BLOCK_COLUMN])
        .withColumns(results)
        .drop("_group", *carry_funcs)
    )


def _sort_into_blocks(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition and sort, then checkpoint because the sampled boundaries would change on recomputation."""
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return checkpoint(
        ordered.withColumns(
            {
                BLOCK_COLUMN: F.spark_partition_id(),
                POSITION_COLUMN: F.monotonically_increasing_id(),
            }
        )
    )


def _block_extents(blocks: DataFrame, *by: str) -> DataFrame:
    return blocks.groupBy(*by, BLOCK_COLUMN).agg(
        F.count("*").alias("_rows"), F.min(POSITION_COLUMN).alias("_first")
    )


def _number_rows_globally(blocks: DataFrame, name: str) -> DataFrame:
    # Only one row per partition is collected to the driver, regardless of table size.
    extents = sorted(_block_extents(blocks).collect())
    offsets = [0] * (extents[-1][BLOCK_COLUMN] + 1 if extents else 0)
    starts = itertools.accumulate((extent["_rows"] for extent in extents), initial=1)
    for extent, start in zip(extents, starts):
        offsets[extent[BLOCK_COLUMN]] = start - extent["_first"]
    row_number = F.col(POSITION_COLUMN) + F.get(
        nested_literal(offsets, "array<bigint>"), BLOCK_COLUMN
    )
    return blocks.withColumn(name, row_number).drop(BLOCK_COLUMN, POSITION_COLUMN)


def _number_rows_by_group(blocks: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    keyed = blocks.withColumn("_group", F.struct(*by))
    n_preceding = F.sum("_rows").over(
        Window.partitionBy("_group").orderBy(BLOCK_COLUMN)
    ) - F.col("_rows")
    offsets = _block_extents(keyed, "_group").select(
        "_group", BLOCK_COLUMN, (n_preceding + 1 - F.col("_first")).alias("_shift")
    )
    numbered = skew_aware_join(
        keyed, checkpoint(offsets), ["_group", BLOCK_COLUMN]
    ).withColumn(name, F.col(POSITION_COLUMN) + F.col("_shift"))
    return numbered.drop("_group", "_shift", BLOCK_COLUMN, POSITION_COLUMN)
