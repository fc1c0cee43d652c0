"""Approximate distinct counts, quantiles and frequent items from bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.expressions import normalize_text
from cohortwatch.functions.flags import is_serious
from cohortwatch.operators.skew import skew_aware_join
from cohortwatch.plans.populations import filter_coded_events
from cohortwatch.sources.store import Table

SUBJECT_SKETCHES = Table("subject_sketches")

# 2**14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
DELAY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# Number of tasks that merge the per-partition sketches before the final merge.
_MERGE_TASKS = 256


def build_subject_sketches(records: DataFrame) -> DataFrame:
    """Return the exact ``n_events`` and a mergeable ``subjects`` sketch for each study and term."""
    # Hash the IDs first, because the sketch would otherwise skip null and empty values.
    sketch = F.hll_sketch_agg(F.xxhash64("subject_id"), _REGISTER_BITS)
    return (
        filter_coded_events(records)
        .groupBy("study_id", "pt")
        .agg(F.count("*").alias("n_events"), sketch.alias("subjects"))
    )


def estimate_pooled_subjects(sketches: DataFrame, studies: DataFrame) -> DataFrame:
    """Estimate subjects per term from :func:`build_subject_sketches`, by compound and overall (null ``compound``)."""
    aggregates = [
        F.sum("n_events").alias("n_events"),
        F.hll_union_agg("subjects").alias("subjects"),
    ]
    by_compound = skew_aware_join(
        sketches, studies.select("study_id", "compound"), "study_id"
    ).groupBy("compound", "pt")
    pooled = (
        by_compound.agg(*aggregates)
        .groupingSets([["compound", "pt"], ["pt"]], "compound", "pt")
        .agg(*aggregates)
    )
    return pooled.select(
        "compound",
        "pt",
        "n_events",
        F.hll_sketch_estimate("subjects").alias("approx_subjects"),
    )


def entry_delay_quantiles(records: DataFrame, studies: DataFrame) -> DataFrame:
    """Estimate quantiles of the data entry delay, in whole seconds since 00:00 on the event's start date."""
    time_of_day = (
        F.hour("entered_at") * 3600
        + F.minute("entered_at") * 60
        + F.second("entered_at")
    )
    delay = (
        F.datediff(F.to_date("entered_at"), "start_date").cast("long") * 86_400
        + time_of_day
    )
    delays = filter_coded_events(records).where("start_date IS NOT NULL")
    delays = delays.select(
        "row_id", "study_id", is_serious().alias("is_serious"), delay.alias("delay")
    )
    groups = skew_aware_join(
        delays, studies.select("study_id", "compound"), "study_id"
    ).groupBy("compound", "is_serious")
    quantiles = F.percentile_approx(
        "delay", list(DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    estimates = [quantiles[i].alias(name) for i, name in enumerate(DELAY_QUANTILES)]
    return groups.agg(F.count("*").alias("n_events"), *estimates)


def find_frequent_wordings(
    records: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find wordings with a relative frequency of at least ``1 / inverse_support``, in a single pass.

    Case and surrounding spaces are ignored. A frequent-items sketch of size M has an error of at most
    3.5 / M of the row count. The sketch is sized to keep this below 25% of the threshold, and estimates
    of at least 75% of the threshold are returned. As a result, there are no false negatives, and no
    wording below half the threshold is returned.
    """
    max_items_tracked = 12 * inverse_support
    wordings = records.select(normalize_text("reported_term").alias("wording")).where(
        "wording <> ''"
    )
    partial_sketches = wordings.groupBy(F.spark_partition_id() % _MERGE_TASKS).agg(
        F.expr(f"approx_top_k_accumulate(wording, {max_items_tracked}) AS sketch"),
        F.expr("count(*) AS n_rows"),
    )
    # Group by a constant so that empty input, which has no sketch to read, produces no rows.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.expr("sum(n_rows) AS n_rows"),
    )
    top_wordings = merged_sketch.selectExpr(
        "n_rows",
        f"inline(approx_top_k_estimate(sketch, {2 * inverse_support})) AS (wording, approx_rows)",
    )
    return top_wordings.where(
        F.col("approx_rows") >= 0.75 * F.col("n_rows") / inverse_support
    ).drop("n_rows")
