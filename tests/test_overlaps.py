"""Compare sketch-based basket overlap estimates with exact counts. All subjects are synthetic."""

import itertools
import math

from pyspark.sql import functions as F

from cohortwatch.catalog import JOBS, load_sql
from cohortwatch.plans.estimates import overlaps
from tests.comparing import assert_matches_sql
from tests.inventing import frame


def test_overlaps_are_exact_within_sketch_capacity(spark, awkward_dir, either_route):
    estimates = JOBS["approx_basket_overlap"](spark, awkward_dir)
    counts = estimates.toDF("basket_a", "basket_b", "n_both", "n_only_a", "n_only_b")
    assert_matches_sql(
        counts, load_sql("exact_basket_overlap"), awkward_dir, at_least=50
    )


def test_large_baskets_stay_within_error_and_sketch_size_bounds(spark, store):
    n_subjects = 300_000
    steps = [*range(1, 19), 50, 1000, 100_000]
    records = spark.range(n_subjects).selectExpr(
        "id AS row_id", "string(id) AS subject_id"
    )
    records = records.withColumn("step", F.explode(F.lit(steps))).where(
        "row_id % step = 0"
    )
    records = records.selectExpr("*", "string(step) AS pt")
    baskets = frame(
        spark,
        "term_baskets",
        [{"basket_id": step, "terms": [str(step)]} for step in steps],
    )
    for batch_filter in ("row_id < 200000", "row_id > 100000"):
        store.add(
            {
                overlaps.BASKET_SKETCHES: overlaps.build_basket_sketches(
                    records.where(batch_filter), baskets
                )
            }
        )
    sketches = overlaps.merge_sketches(store.read(overlaps.BASKET_SKETCHES))

    estimates = {
        (a, b): counts
        for a, b, *counts in overlaps.estimate_basket_overlaps(sketches).collect()
    }

    assert sorted(estimates) == list(itertools.combinations(steps, 2))
    assert (
        sketches.selectExpr("max(length(subjects))").first()[0]
        < 8 * 2**overlaps.SKETCH_BITS + 100
    )
    for (a, b), counts in estimates.items():
        n_a, n_b, n_both = (
            len(range(0, n_subjects, step)) for step in (a, b, math.lcm(a, b))
        )
        n_union = n_a + n_b - n_both
        for estimate, exact in zip(counts, (n_both, n_a - n_both, n_b - n_both)):
            assert abs(estimate - exact) <= (
                0.06 * math.sqrt(exact * n_union) + 0.001 * n_union + 1 if exact else 0
            )
