"""Compare as-of, overlap and nearest-neighbour joins with nested-loop reference implementations."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortwatch.operators.asof import asof_join
from cohortwatch.operators.intervals import overlap_join, overlapping_pairs
from cohortwatch.operators.neighbours import nearest_join
from tests.comparing import collect_sorted_rows


def generate_skewed_key(rng: random.Random) -> str | None:
    """Return a random join key, choosing the hot key half of the time."""
    return rng.choice(["hot", rng.choice([None, *"abcdefghijklmnopqrstuvwxyz"])])


@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_matches_latest_row_and_breaks_ties_by_greatest_value(
    spark, either_route, strict
):
    rng = random.Random(1)
    left, right = (
        [
            (generate_skewed_key(rng), rng.choice([None, *range(12)]), i)
            for i in range(200)
        ]
        for _ in range(2)
    )
    left += left[:20]
    expected = []
    for key, time, number in left:
        candidates = [
            row[1:]
            for row in right
            if None not in (key, time, row[1]) and row[0] == key
        ]
        expected.append(
            (
                key,
                time,
                number,
                max(
                    (row for row in candidates if row[0] + strict <= time), default=None
                ),
            )
        )

    dfs = (
        spark.createDataFrame(rows, "key string, time int, number int")
        for rows in (left, right)
    )
    actual = asof_join(*dfs, ["key"], "time", strict=strict).collect()
    assert Counter(
        (*row[:3], row.match and tuple(row.match)) for row in actual
    ) == Counter(expected)


def test_asof_join_splits_hot_key_with_identical_times_across_partitions(
    spark, tight_limits
):
    df = spark.range(2000).selectExpr("id", "'hot' AS key", "1 AS time")
    partition_counts = (
        asof_join(df, df, ["key"], "time")
        .groupBy(F.spark_partition_id(), "match.id")
        .count()
        .collect()
    )
    assert {row.id for row in partition_counts} == {1999} and max(
        row["count"] for row in partition_counts
    ) < 800


@pytest.fixture(scope="module")
def intervals() -> list[tuple]:
    rng, rows = random.Random(2), []
    for i in range(240):
        first = rng.choice(
            [rng.randrange(-70, 70), rng.randrange(-9000, 9000), 64, -(2**40)]
        )
        last = first + rng.choice(
            [-1, 0, 0, 1, 63, 64, 511, 512, rng.randrange(5000), 2**61]
        )
        rows.append(
            (
                i,
                generate_skewed_key(rng),
                *rng.choice([(first, last)] * 8 + [(first, None), (None, last)]),
            )
        )
    return rows


def find_overlaps(pairs) -> list[tuple]:
    overlaps = []
    for a, b in pairs:
        if a[1] == b[1] and None not in (a[1], a[2], b[2]):
            first = max(a[2], b[2])
            last = min((end for end in (a[3], b[3]) if end is not None), default=None)
            overlaps += [(a[0], b[0], first, last)] * (last is None or first <= last)
    return sorted(overlaps, key=repr)


def test_overlap_join_returns_each_pair_once(spark, intervals, either_route):
    left, right = intervals[:150], intervals[100:]
    dfs = (
        spark.createDataFrame(rows, "id int, key string, first bigint, last bigint")
        for rows in (left, right)
    )
    actual_df = overlap_join(*dfs, ["key"]).select("a.id", "b.id", "first", "last")
    assert collect_sorted_rows(actual_df) == find_overlaps(
        itertools.product(left, right)
    )


def test_overlap_self_join_returns_each_pair_once(spark, intervals, tight_limits):
    df = spark.createDataFrame(
        intervals, "id int, key string, first bigint, last bigint"
    )
    actual_df = overlapping_pairs(df, ["key"], "id")
    actual_df = actual_df.selectExpr(
        "least(a.id, b.id)", "greatest(a.id, b.id)", "first", "last"
    )
    assert collect_sorted_rows(actual_df) == find_overlaps(
        itertools.combinations(intervals, 2)
    )


def test_overlapping_pairs_splits_skewed_bin_across_partitions(spark, tight_limits):
    df = spark.range(200).selectExpr("id", "'hot' AS key", "1 AS first", "2 AS last")
    partition_counts = dict(
        overlapping_pairs(df, ["key"], "id")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(partition_counts.values()) == 200 * 199 // 2
        and max(partition_counts.values()) < sum(partition_counts.values()) / 3
    )


@pytest.mark.parametrize("fan_out", [4, 32])
def test_nearest_join_handles_ties_and_extreme_outliers(spark, either_route, fan_out):
    rng = random.Random(3)

    def make_row(label: int) -> tuple:
        y = rng.choice([rng.randrange(40) / 10] * 12 + [None, -0.0, 1e4, 1e17, -1e300])
        return (
            f"{label:x}",
            generate_skewed_key(rng),
            rng.choice([*range(20, 30), 2**31 - 1]),
            y,
        )

    queries, candidates = (
        [make_row(label) for label in rng.sample(range(999), size)]
        for size in (300, 400)
    )
    queries.append(("alone", "no such key", 1, 1.0))
    expected = []
    for label, key, x, y in queries:
        eligible = [
            candidate
            for candidate in candidates
            if None not in (*candidate, y) and candidate[1] == key
        ]
        expected.append(
            (
                label,
                min(
                    ((abs(x - row[2]) + abs(y - row[3]), row[0]) for row in eligible),
                    default=None,
                ),
            )
        )

    dfs = (
        spark.createDataFrame(rows, "label string, key string, x int, y double")
        for rows in (queries, candidates)
    )
    actual = nearest_join(*dfs, ["key"], ["x", "y"], "label", fan_out).collect()
    assert sorted(
        (row.label, row.nearest and tuple(row.nearest)) for row in actual
    ) == sorted(expected)
