"""Isotonic regression of rates using integer arithmetic, for groups of any size.

The fitted rates are the slopes of the lower convex hull of the cumulative trials and successes. Partial hulls can
be merged into the full hull, so large groups are reduced by tree aggregation over tiles. See Barlow, Bartholomew,
Bremner and Brunk, "Statistical inference under order restrictions" (1972).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch import limits
from cohortwatch.operators.asof import asof_join
from cohortwatch.operators.ordering import running_total, with_running_values
from cohortwatch.sources.workspace import checkpoint


def with_isotonic_rates(
    df: DataFrame, by: Sequence[str], order: str, successes: str, trials: str
) -> DataFrame:
    """Add a ``pooled`` struct with the total ``successes`` and ``trials`` of consecutive rows sharing a fitted rate.

    Their ratio is the non-decreasing fit along ``order`` that minimises the squared error, weighted by trials.
    Keys must not be null, ``order`` must have no ties, and every row must have at least one trial.
    """
    totals = {"_place": F.lit(1), "_x": F.col(trials), "_y": F.col(successes)}
    df = checkpoint(
        with_running_values(
            df,
            [order],
            by,
            **{name: running_total(col) for name, col in totals.items()},
        )
    )
    prev_point = f"named_struct('_place', _place - 1, '_x', _x - `{trials}`, '_y', _y - `{successes}`)"
    hulls = df.selectExpr(
        *by,
        "_place - 1 AS tile",
        f"array({prev_point}, struct(_place, _x, _y)) AS hull",
    )

    n_tiles = df.agg(F.zeroifnull(F.max("_place"))).first()[0]
    fan_in = limits.MAX_TILE_MEMBERS.of(df.sparkSession)
    while n_tiles > 1:
        grouped = hulls.groupBy(*by, F.expr(f"tile div {fan_in} AS tile")).agg(
            F.collect_list("hull").alias("hull")
        )
        hulls = grouped.withColumn("hull", _lower_hull(F.sort_array(F.flatten("hull"))))
        n_tiles = -(-n_tiles // fan_in)

    edge = "named_struct('_place', hull[i]._place + 1, 'successes', it._y - hull[i]._y, 'trials', it._x - hull[i]._x)"
    pools = checkpoint(hulls).selectExpr(
        *by, f"inline(transform(slice(hull, 2, size(hull)), (it, i) -> {edge}))"
    )
    pooled = asof_join(df, pools, by, "_place", "pooled")
    return pooled.withColumn("pooled", F.col("pooled").dropFields("_place")).drop(
        *totals
    )


def _lower_hull(points: Column) -> Column:
    """Compute the lower convex hull of sorted points, keeping only vertices where the slope strictly increases."""

    def add_point(hull: Column, point: Column) -> Column:
        def is_hull_vertex(vertex: Column, index: Column) -> Column:
            prev_vertex = F.get(hull, index - 1)
            scaled_slope_in = (vertex["_y"] - prev_vertex["_y"]).cast("decimal(19)") * (
                point["_x"] - vertex["_x"]
            )
            scaled_slope_out = (point["_y"] - vertex["_y"]).cast("decimal(19)") * (
                vertex["_x"] - prev_vertex["_x"]
            )
            return (index == 0) | (scaled_slope_in < scaled_slope_out)

        return F.concat(F.filter(hull, is_hull_vertex), F.array(point))

    return F.aggregate(
        points,
        F.expr("CAST(array() AS ARRAY<STRUCT<_place BIGINT, _x BIGINT, _y BIGINT>>)"),
        add_point,
    )
