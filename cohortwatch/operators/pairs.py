"""Exact co-occurrence counts for pairs of members that share a minimum number of sets.

Generating all pairs is quadratic in the size of the largest set, so several optimisations are applied:

* Members that appear in too few sets cannot form a qualifying pair and are filtered out.
* A qualifying pair shares at least ``min_shared`` sets, so it is still found if the ``min_shared - 1``
  largest sets are never expanded. Those are only probed afterwards for candidate pairs from the other sets.
* The remaining large sets are split into tiles, so no task holds or expands an entire large set.
* Identical tiles are deduplicated and weighted, and counts are partially aggregated before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch import limits
from cohortwatch.operators.skew import skew_aware_join
from cohortwatch.sources.workspace import checkpoint, stage


def shared_set_counts(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Count co-occurring pairs in ``memberships(set_id, member)``, which must have no duplicates or nulls.

    Returns ``(a, b, n_both, n_a, n_b)`` with ``a < b`` for each pair that shares at least
    ``min_shared`` sets; ``n_a`` and ``n_b`` are the numbers of sets containing each member.
    """
    memberships = stage(memberships)
    members = (
        memberships.groupBy("member")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_shared)
    )
    members = checkpoint(members.withColumn("code", F.monotonically_increasing_id()))
    encoded = skew_aware_join(
        memberships, members.select("member", "code"), "member"
    ).drop("member")

    tile_size = limits.MAX_TILE_MEMBERS.of(memberships.sparkSession)
    large_sets = checkpoint(
        encoded.groupBy("set_id").count().where(F.col("count") > tile_size)
    )
    if large_sets.isEmpty():
        counts = _count_pairs(_small_set_tiles(encoded))
        members = members.withColumn("probed_sets", F.array())
        n_probed = 0
    else:
        probed_sets = checkpoint(
            large_sets.orderBy(F.desc("count"), "set_id").limit(min_shared - 1)
        )
        tiled_sets = large_sets.join(probed_sets, "set_id", "left_anti")
        n_probed = probed_sets.count()
        tiled_sets = tiled_sets.select(
            "set_id", F.ceil(F.col("count") / tile_size).alias("n_tiles")
        )
        small_sets = _small_set_tiles(
            skew_aware_join(encoded, large_sets, "set_id", "left_anti")
        )
        counts = _count_pairs(
            small_sets.unionByName(
                _large_set_tile_pairs(skew_aware_join(encoded, tiled_sets, "set_id"))
            )
        )
        probed_by_member = skew_aware_join(
            encoded, probed_sets, "set_id", "left_semi"
        ).groupBy("code")
        members = members.join(
            probed_by_member.agg(F.collect_list("set_id").alias("probed_sets")),
            "code",
            "left",
        )
        members = checkpoint(
            members.withColumn("probed_sets", F.coalesce("probed_sets", F.array()))
        )

    counts = counts.where(F.col("n_sets") + n_probed >= min_shared)
    for side in ("x", "y"):
        member_lookup = members.select(
            F.col("code").alias(f"{side}_code"),
            F.struct("member", "n", "probed_sets").alias(side),
        )
        counts = skew_aware_join(counts, member_lookup, f"{side}_code", costly=True)
    pairs = counts.selectExpr(
        "IF(x.member < y.member, x, y) AS a",
        "IF(x.member < y.member, y, x) AS b",
        "n_sets + size(array_intersect(x.probed_sets, y.probed_sets)) AS n_both",
    )
    frequent_pairs = pairs.where(F.col("n_both") >= min_shared)
    return frequent_pairs.selectExpr(
        "a.member AS a", "b.member AS b", "n_both", "a.n AS n_a", "b.n AS n_b"
    )


def _small_set_tiles(encoded: DataFrame) -> DataFrame:
    """Collect each small set into one tile, ``codes``. A null ``others`` marks it as paired with itself."""
    sets = encoded.groupBy("set_id").agg(
        F.sort_array(F.collect_list("code")).alias("codes")
    )
    return sets.where("size(codes) > 1").selectExpr(
        "codes", "CAST(NULL AS ARRAY<BIGINT>) AS others"
    )


def _large_set_tile_pairs(encoded: DataFrame) -> DataFrame:
    """Split large sets into tiles and pair each tile with itself and every later tile of the same set."""
    tiles = encoded.groupBy(
        "set_id", "n_tiles", F.pmod(F.xxhash64("code"), "n_tiles").alias("tile")
    )
    tiles = checkpoint(tiles.agg(F.sort_array(F.collect_list("code")).alias("codes")))
    left_tiles = tiles.selectExpr(
        "set_id", "tile", "codes", "explode(sequence(tile, n_tiles - 1)) AS other_tile"
    )
    right_tiles = tiles.selectExpr("set_id", "tile AS other_tile", "codes AS others")
    return left_tiles.join(right_tiles, ["set_id", "other_tile"]).selectExpr(
        "codes", "IF(tile = other_tile, NULL, others) AS others"
    )


def _count_pairs(tiles: DataFrame) -> DataFrame:
    weighted = tiles.groupBy("codes", "others").agg(F.count("*").alias("weight"))
    exploded = weighted.selectExpr("*", "posexplode(codes) AS (at, code)")
    pairs = exploded.selectExpr(
        "weight", "code", "explode(coalesce(others, slice(codes, 1, at))) AS other"
    )
    by_pair = pairs.groupBy(
        F.least("code", "other").alias("x_code"),
        F.greatest("code", "other").alias("y_code"),
    )
    return by_pair.agg(F.sum("weight").alias("n_sets"))
