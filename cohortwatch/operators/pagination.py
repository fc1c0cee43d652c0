"""Pagination using a parallel prefix scan.

A row's position depends on all preceding rows, but only through the line offset on the current page. Each tile of
rows is therefore summarised as a transition table of lines advanced per starting offset. These tables are combined
recursively until one tile remains, and the actual starting offsets are then propagated back down.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch import limits
from cohortwatch.sources.workspace import checkpoint

# Maps the current line offset and a row or tile to the next line offset.
_AdvanceFn = Callable[[Column, Column], Column]

# Maps a tile's ``items`` to its transition table: the lines advanced from each starting offset on the page.
_TransitionsFn = Callable[[Column], Column]


def paginate(df: DataFrame, by: Sequence[str], page_lines: int) -> DataFrame:
    """Add ``first_line``, each row's 0-based line offset across all pages of its ``by`` group.

    ``row_no`` must be consecutive from 1 within each group. Each row occupies ``n_lines`` and may span pages. A page
    break is inserted before a row whose ``lines_needed`` exceeds the remaining lines, unless the page is empty.
    """

    def advance_row(offset: Column, row: Column) -> Column:
        remaining = F.pmod(-offset, F.lit(page_lines))
        return (
            F.when(row["lines_needed"] > remaining, offset + remaining).otherwise(
                offset
            )
            + row["n_lines"]
        )

    @F.arrow_udf("array<bigint>")
    def transitions_udf(n_lines: pa.Array, lines_needed: pa.Array) -> pa.Array:
        """Compute transition tables with the ``advance_row`` logic, vectorised over tiles and starting offsets."""
        sizes = n_lines.value_lengths().to_numpy()
        row_mask = np.arange(sizes.max(initial=0)) < sizes[:, None]
        steps = np.zeros((2, *row_mask.shape), np.int64)
        steps[:, row_mask] = (
            n_lines.flatten().to_numpy(),
            lines_needed.flatten().fill_null(0).to_numpy(),
        )
        offsets = np.tile(np.arange(page_lines), (len(sizes), 1))
        for i, active in enumerate(row_mask.T):
            (lines, needed), active_offsets = steps[:, active, i, None], offsets[active]
            remaining = -active_offsets % page_lines
            offsets[active] = active_offsets + remaining * (needed > remaining) + lines
        deltas = (offsets - np.arange(page_lines)).ravel()
        return pa.ListArray.from_arrays(
            np.arange(len(sizes) + 1, dtype=np.int32) * page_lines, deltas
        )

    def compute_transitions(tile: Column) -> Column:
        return transitions_udf(tile["n_lines"], tile["lines_needed"])

    items = df.select(
        F.struct(*by).alias("group"),
        F.expr("row_no - 1 AS number"),
        F.struct("*").alias("item"),
    )
    with_offsets = _with_line_offsets(
        items,
        advance_row,
        compute_transitions,
        df.agg(F.zeroifnull(F.max("row_no"))).first()[0],
        page_lines,
    )
    return with_offsets.selectExpr("item.*", "end - item.n_lines AS first_line")


def _with_line_offsets(
    items: DataFrame,
    advance: _AdvanceFn,
    compute_transitions: _TransitionsFn,
    max_items: int,
    page_lines: int,
) -> DataFrame:
    """Add ``start`` and ``end`` line offsets to each row of ``items(group, number, item)``."""

    def advance_tile(offset: Column, transitions: Column) -> Column:
        return offset + transitions[offset % page_lines]

    def compose_transitions(tiles: Column) -> Column:
        # A group's first tile always starts on an empty page.
        start_offsets = F.expr(f"sequence(0L, IF(tile = 0, 0, {page_lines - 1}))")
        return F.transform(
            start_offsets,
            lambda offset: F.aggregate(tiles, offset, advance_tile) - offset,
        )

    fan_in = limits.MAX_TILE_MEMBERS.of(items.sparkSession)
    tiles = items.groupBy("group", F.expr(f"number div {fan_in} AS tile"))
    tiles = tiles.agg(
        F.sort_array(F.collect_list(F.struct("number", "item")))["item"].alias("items")
    )
    if max_items <= fan_in:
        tiles = tiles.withColumn("entry", F.expr("0L"))
    else:
        tiles = checkpoint(tiles)
        summaries = tiles.select(
            "group",
            F.col("tile").alias("number"),
            compute_transitions(F.col("items")).alias("item"),
        )
        tile_offsets = _with_line_offsets(
            summaries,
            advance_tile,
            compose_transitions,
            -(-max_items // fan_in),
            page_lines,
        )
        tiles = tiles.join(
            tile_offsets.selectExpr("group", "number AS tile", "start AS entry"),
            ["group", "tile"],
        )

    def append_offset(acc: Column, item: Column) -> Column:
        return F.array_append(acc, advance(F.element_at(acc, -1), item))

    scanned = tiles.withColumn(
        "marks", F.aggregate("items", F.array("entry"), append_offset)
    )
    exploded = scanned.selectExpr(
        "group", "tile", "marks", "posexplode(items) AS (at, item)"
    )
    return exploded.selectExpr(
        "group",
        f"tile * {fan_in} + at AS number",
        "item",
        "marks[at] start",
        "marks[at + 1] end",
    )
