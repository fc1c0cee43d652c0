"""Compare the generic operators with native window functions, joins and brute-force implementations."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortwatch import limits
from cohortwatch.operators import graphs, ordering, reshape, skew
from cohortwatch.operators.crosstab import CohortColumns, Crosstab
from cohortwatch.operators.pairs import shared_set_counts
from tests.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def uneven(spark):
    """Return a skewed DataFrame where a third of the rows share a hot key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 100) END AS key"
    return spark.range(600).selectExpr(
        "id", key_expr, "id * 7919 % 601 AS place", "nullif(id % 7, 3) AS amount"
    )


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        pid for (pid, _) in df.select(F.spark_partition_id(), F.struct("*")).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_native_join(spark, uneven, either_route, how):
    lookup = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("7", 3), (None, 4), ("unused", 5)],
        "key string, found int",
    )
    assert collect_sorted_rows(
        skew.skew_aware_join(uneven, lookup, "key", how)
    ) == collect_sorted_rows(uneven.join(lookup, "key", how))


def test_group_totals_match_window_function(uneven, either_route):
    expected = uneven.withColumn(
        "total", F.sum("amount").over(Window.partitionBy("key"))
    )
    assert collect_sorted_rows(
        skew.with_group_totals(uneven, ["key"], total=F.sum("amount"))
    ) == collect_sorted_rows(expected)


def test_hot_key_is_spread_across_partitions(uneven, tight_limits):
    lookup = uneven.groupBy("key").count()
    assert largest_task_share(uneven.join(lookup, "key", "left")) >= 1 / 3
    assert (
        largest_task_share(skew.skew_aware_join(uneven, lookup, "key", "left")) < 1 / 4
    )
    assert largest_task_share(ordering.number_rows(uneven, ["place"], ["key"])) < 1 / 4
    assert largest_task_share(ordering.number_rows(uneven, ["key", "place"])) < 1 / 4


def test_fits_broadcast_uses_byte_size_not_row_count(spark, configure):
    configure({limits.MAX_BROADCAST_BYTES.setting: "10000"})
    df = spark.range(10)
    assert skew.fits_broadcast(df.selectExpr("id", "'short' AS text"))
    assert not skew.fits_broadcast(df.selectExpr("id", "repeat('long', 1000) AS text"))
    assert not skew.fits_broadcast(
        df.selectExpr("id", "array_repeat(id, 1000) AS numbers")
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_row_numbers_match_window_function(uneven, either_route, by):
    order_by = [F.desc_nulls_last("amount"), "place"]
    expected = uneven.withColumn(
        "row_no", F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    assert collect_sorted_rows(
        ordering.number_rows(uneven, order_by, by)
    ) == collect_sorted_rows(expected)


def test_number_rows_returns_sorted_output(uneven, tight_limits):
    assert [
        row.row_no for row in ordering.number_rows(uneven, ["place"]).collect()
    ] == list(range(1, 601))


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_values_match_window_functions(uneven, tight_limits, by):
    columns = {
        "total": ordering.running_total(F.col("id")),
        "least": ordering.running_min(F.col("amount") * F.col("id")),
        "most": ordering.running_max(F.col("amount") * F.col("id")),
        "before": ordering.previous_row("amount"),
        "after": ordering.next_row("amount", "id"),
    }
    window = Window.partitionBy(*by).orderBy("place")
    expected = uneven.withColumns(
        {name: spec.within.over(window) for name, spec in columns.items()}
    )
    assert collect_sorted_rows(
        ordering.with_running_values(uneven, ["place"], by, **columns)
    ) == collect_sorted_rows(expected)


def test_crosstab_fills_zeros_and_separates_cohort_named_all_from_total(
    spark, either_route
):
    columns = CohortColumns(
        spark.createDataFrame(
            [("2", 4), ("10", 5), ("All", 6)], "cohort string, denom long"
        )
    )
    counts = spark.createDataFrame(
        [(None, "2", 1), (None, "All", 2)], "item string, cohort string, n long"
    )
    crosstab = Crosstab.of(counts, columns, ["item"], ["n"])
    expected = [
        (None, 1, "10", 5, 0),
        (None, 2, "2", 4, 1),
        (None, 3, "All", 6, 2),
        (None, 4, "All", 15, 3),
    ]
    assert collect_sorted_rows(crosstab.cells()) == expected
    assert collect_sorted_rows(
        crosstab.rendered(lambda cell: cell["denom"] - cell["n"])
    ) == [(None, [5, 3, 4, 12])]


def test_reshape_preserves_nulls_and_dotted_column_names(spark):
    long_df = spark.createDataFrame(
        [("a", "1.5 mg", 1), ("b", "5 mg", 2)], "item string, dose string, n long"
    )
    wide_df = reshape.to_wide(long_df, ["item"], "dose", "n")
    assert wide_df.columns == ["item", "1.5 mg", "5 mg"]
    assert collect_sorted_rows(
        reshape.to_wide(long_df, ["item"], "dose", "n", fill=0)
    ) == [("a", 1, 0), ("b", 0, 2)]
    assert (
        len(collect_sorted_rows(reshape.to_long(wide_df, ["item"], "dose", "n"))) == 4
    )
    assert collect_sorted_rows(
        reshape.transpose(reshape.transpose(wide_df, "item", "dose"), "dose", "item")
    ) == collect_sorted_rows(wide_df)


def walk_to_root(edges: dict[int, int], node: int) -> tuple[int, int | None]:
    path = []
    while node in edges and node not in path:
        path.append(node)
        node = edges[node]
    return (min(path[path.index(node) :]), None) if node in path else (node, len(path))


@pytest.mark.parametrize("seed", [1, 2])
def test_follow_chains_handles_varying_chain_and_cycle_lengths(spark, seed):
    rng = random.Random(seed)
    unused_ids = iter(rng.sample(range(10_000), 10_000))
    edges = {}
    for tail_len, cycle_len in itertools.product(
        [0, 1, 2, 7, 70], [0, 1, 2, 3, 4, 8, 9, 33]
    ):
        nodes = list(itertools.islice(unused_ids, tail_len + cycle_len))
        edges |= dict(itertools.pairwise(nodes + nodes[tail_len : tail_len + 1]))
    edges |= {next(unused_ids): rng.choice(list(edges)) for _ in range(200)}
    actual = graphs.follow_chains(
        spark.createDataFrame(edges.items(), "node long, target long")
    )
    assert {row.node: (row.end, row.steps) for row in actual.collect()} == {
        node: walk_to_root(edges, node) for node in edges
    }


def test_connected_components_match_brute_force(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    edges += itertools.pairwise(rng.sample(range(300, 500), 200))
    edges += [(599, leaf) for leaf in range(500, 560)] + [(700, 700)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    actual = graphs.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert dict(actual.collect()) == {
        node: min(component) for node, component in components.items()
    }


def test_find_ancestors_handles_deep_chains_and_cycles(spark):
    edges = [
        *((node, node - 1 if node else None) for node in range(20)),
        (30, 31),
        (31, 30),
    ]
    chain_ancestors = [
        (node, ancestor) for node in range(20) for ancestor in range(node + 1)
    ]
    actual = graphs.find_ancestors(
        spark.createDataFrame(edges, "node long, parent long")
    )
    assert collect_sorted_rows(actual) == sorted(
        [*chain_ancestors, *itertools.product([30, 31], repeat=2)], key=repr
    )


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_shared_set_counts_match_brute_force(spark, either_route, min_shared):
    rng = random.Random(min_shared)
    sets = [
        rng.sample(range(40), size)
        for size in [40, 35, 30, 17, 9, 5, *[4, 3, 2, 1] * 10]
    ] + [[1, 2, 3]] * 5
    member_counts = Counter(itertools.chain(*sets))
    pair_counts = Counter(
        pair for members in sets for pair in itertools.combinations(sorted(members), 2)
    )
    expected = [
        (a, b, n, member_counts[a], member_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_shared
    ]
    memberships = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    actual = shared_set_counts(
        spark.createDataFrame(memberships, "set_id long, member long"), min_shared
    )
    assert collect_sorted_rows(actual) == sorted(expected, key=repr)


def test_shared_set_counts_avoids_pair_explosion_on_large_set(spark):
    """Enumerating all pairs in the large set would produce five billion rows."""
    members = spark.range(100_000)
    memberships = members.selectExpr("id DIV 2 AS set_id", "id AS member").union(
        members.selectExpr("-1", "id")
    )
    assert (
        shared_set_counts(memberships, 2).where("b = a + 1 AND n_both = 2").count()
        == 50_000
    )
