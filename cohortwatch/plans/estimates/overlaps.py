"""Subject overlap between term baskets, estimated with theta sketches, which support intersection and difference."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.operators.ordering import number_rows
from cohortwatch.operators.skew import skew_aware_join
from cohortwatch.plans.terms.baskets import expand_basket_terms
from cohortwatch.sources.store import Table
from cohortwatch.sources.workspace import checkpoint

BASKET_SKETCHES = Table("basket_sketches")

# A sketch retains 2**13 hashes (64 KiB). For T subjects out of a union of U, the error is about sqrt(T * U) / 90.
SKETCH_BITS = 13

_SKETCHES_PER_TILE = 16


def build_basket_sketches(records: DataFrame, baskets: DataFrame) -> DataFrame:
    """Build a ``subjects`` sketch for each basket that has subjects. All null IDs count as one subject.

    Sketches are built per term and then merged, to avoid duplicating a record for every basket containing its term.
    """
    basket_terms = expand_basket_terms(baskets)
    basket_events = skew_aware_join(
        records.select("row_id", "subject_id", "pt"),
        basket_terms.select("pt"),
        "pt",
        "left_semi",
    )
    # Hash the IDs first, because the sketch would otherwise skip null and empty values.
    term_sketches = basket_events.groupBy("pt").agg(
        F.theta_sketch_agg(F.xxhash64("subject_id"), SKETCH_BITS).alias("subjects")
    )
    return merge_sketches(
        skew_aware_join(term_sketches, basket_terms, "pt", costly=True)
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into one per basket, for example to combine stored and new records."""
    return sketches.groupBy("basket_id").agg(
        F.theta_union_agg("subjects", SKETCH_BITS).alias("subjects")
    )


def estimate_basket_overlaps(sketches: DataFrame) -> DataFrame:
    """Estimate the shared and exclusive subject counts of each basket pair. A true count of 0 is estimated as 0.

    Sketches are batched into tiles and only paired within a task, so far fewer are shuffled than there are pairs.
    """
    by_tile = number_rows(sketches, ["basket_id"]).groupBy(
        F.expr(f"(row_no - 1) div {_SKETCHES_PER_TILE} AS tile")
    )
    tiles = checkpoint(
        by_tile.agg(F.collect_list(F.struct("basket_id", "subjects")).alias("lower"))
    )
    replicated_tiles = tiles.selectExpr(
        "tile AS home", "lower AS higher", "explode(sequence(0L, tile)) AS tile"
    )
    n_partitions = int(sketches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_pairs = replicated_tiles.join(tiles.hint("merge"), "tile").repartition(
        n_partitions, "home", "tile"
    )
    basket_pairs = tile_pairs.selectExpr("higher", "inline(lower) AS (basket_a, a)")
    basket_pairs = basket_pairs.selectExpr(
        "basket_a", "a", "inline(higher) AS (basket_b, b)"
    ).where("basket_a < basket_b")
    return basket_pairs.selectExpr(
        "basket_a",
        "basket_b",
        "theta_sketch_estimate(theta_intersection(a, b)) AS approx_both",
        "theta_sketch_estimate(theta_difference(a, b)) AS approx_only_a",
        "theta_sketch_estimate(theta_difference(b, a)) AS approx_only_b",
    )
