"""Exact nearest-neighbour join without a search radius.

Each group's candidates are sorted and packed into a bounding-box tree, with one table per level. Queries traverse
the tree level by level. Each box stores a representative candidate that gives an upper bound on the distance, and
boxes that cannot contain a better match are pruned. A query therefore visits only a few boxes per level, regardless
of its location or group size. See Roussopoulos, Kelley and Vincent, "Nearest neighbor queries" (SIGMOD 1995).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.functions.expressions import evaluate_once
from cohortwatch.operators.ordering import number_rows
from cohortwatch.operators.skew import skew_aware_join
from cohortwatch.sources.workspace import checkpoint

FAN_OUT = 32


def nearest_join(
    queries: DataFrame,
    candidates: DataFrame,
    by: Sequence[str],
    on: Sequence[str],
    label: str,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Add a ``nearest`` struct with the ``distance`` and ``label`` of the closest candidate in the same ``by`` group.

    Uses Manhattan distance in double precision over the ``on`` columns, which must be finite. List
    low-cardinality columns first for the fastest search. Ties are broken by the smallest ``label``, and a
    candidate may match multiple queries. Rows with a null key or coordinate never match; ``nearest`` is
    null for unmatched queries.
    """
    if fan_out < 2:
        raise ValueError("A box must hold at least two others.")
    axes = [f"x{i}" for i in range(len(on))]
    point = F.struct(
        *(F.col(name).cast("double").alias(axis) for name, axis in zip(on, axes))
    )
    search_cols = {"_keys": F.struct(*by), "_point": point}
    valid_queries, valid_candidates = (
        df.dropna(subset=[*by, *on]).withColumns(search_cols)
        for df in (queries, candidates)
    )

    points = checkpoint(
        valid_candidates.groupBy(*search_cols).agg(F.min(label).alias("label"))
    )
    *inner_levels, leaves = _build_tree_levels(points, axes, fan_out)
    frontier = checkpoint(valid_queries.select(*search_cols).distinct()).selectExpr(
        "*", "0L AS box"
    )
    for level in inner_levels:
        frontier = checkpoint(
            _prune_children(
                _with_best_child(
                    skew_aware_join(frontier, level, ["_keys", "box"]), axes
                ),
                axes,
            )
        )
    matches = _with_best_child(
        skew_aware_join(frontier, leaves, ["_keys", "box"]), axes
    )
    nearest = checkpoint(
        matches.groupBy(*search_cols).agg(F.min("best").alias("nearest"))
    )
    return skew_aware_join(
        queries.withColumns(search_cols), nearest, list(search_cols), "left"
    ).drop(*search_cols)


def _build_tree_levels(
    points: DataFrame, axes: Sequence[str], fan_out: int
) -> list[DataFrame]:
    """Return each level's boxes and ``children``, root first. The point with the smallest label represents its box."""
    max_group_size = (
        points.groupBy("_keys").count().agg(F.zeroifnull(F.max("count"))).first()[0]
    )
    boxes = number_rows(
        points, ["_point"], ["_keys"], largest_group=max_group_size
    ).withColumn("box", F.col("row_no") - 1)
    boxes = boxes.withColumns(dict.fromkeys(["low", "high", "shown"], F.col("_point")))
    levels = []
    while not levels or fan_out ** len(levels) < max_group_size:
        boxes = boxes.groupBy("_keys", F.expr(f"box div {fan_out} AS parent")).agg(
            F.struct(*(F.min(f"low.{axis}").alias(axis) for axis in axes)).alias("low"),
            F.struct(*(F.max(f"high.{axis}").alias(axis) for axis in axes)).alias(
                "high"
            ),
            F.min("label").alias("label"),
            F.min(F.struct("label", "shown"))["shown"].alias("shown"),
            F.collect_list(F.struct("box", "low", "high", "label", "shown")).alias(
                "children"
            ),
        )
        boxes = checkpoint(boxes.withColumnRenamed("parent", "box"))
        levels.insert(0, boxes.select("_keys", "box", "children"))
    return levels


def _with_best_child(frontier: DataFrame, axes: Sequence[str]) -> DataFrame:
    distance = " + ".join(f"abs(_point.{axis} - it.shown.{axis})" for axis in axes)
    best = F.expr(
        f"array_min(transform(children, it -> struct({distance} AS distance, it.label AS label)))"
    )
    return frontier.withColumn("best", evaluate_once(best))


def _prune_children(frontier: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Prune child boxes whose lower bound exceeds the best match. Rounding is monotonic, so the bound stays valid."""
    min_distance = " + ".join(
        f"greatest(it.low.{axis} - _point.{axis}, _point.{axis} - it.high.{axis}, 0D)"
        for axis in axes
    )
    bounds = f"transform(children, it -> struct(it.box AS box, struct({min_distance} AS distance, it.label AS label) AS bound))"
    children = frontier.selectExpr(
        "_keys", "_point", "best", f"inline(filter({bounds}, it -> it.bound <= best))"
    )
    children = children.withColumn(
        "best", F.min("best").over(Window.partitionBy("_keys", "_point"))
    )
    return children.where("bound <= best").select("_keys", "_point", "box")
