"""Concordance index (C-index) of a score against failure times, computed over all pairs without materialising them.

Two distinct times share a binary prefix, followed by a bit that is 0 in the earlier and 1 in the later. Each row is
exploded into one trie node per bit of its time, keyed by the higher bits, so every pair diverges at exactly one node.
Running totals over a node's scores then count its pairs. See Harrell et al. (1982) for the metric.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.functions.expressions import alias_columns
from cohortwatch.operators.ordering import running_total, with_running_values
from cohortwatch.operators.skew import split_and_repartition_groups
from cohortwatch.sources.workspace import checkpoint

_NODE_KEYS = ("group", "stratum", "bit", "above")
_SIDES = ("early", "late")


def concordance_index(
    df: DataFrame,
    by: Sequence[str],
    score_col: str,
    time_col: str,
    event_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute, per ``by`` group, the fraction of comparable pairs in which the row that fails first scores higher.

    Two rows are comparable if they are in the same ``within`` stratum and one has an event at an integer time that the
    other survives past. A censored row survives past its own time. Tied scores count as half, grouping is null-safe,
    and rows with a null score, time or event are dropped. Returns ``n_pairs`` (a double, since it can overflow
    64 bits) and ``concordance``. Groups with no comparable pairs are omitted.
    """
    time_key = 2 * F.col(time_col).cast("long") + (~F.col(event_col)).cast("long")
    projection = {
        "group": F.struct(*by),
        "stratum": F.struct(F.lit(0), *within),
        "score": F.col(score_col),
        "place": time_key,
    }
    valid_df = checkpoint(
        df.select(*alias_columns(projection)).where(
            "score IS NOT NULL AND place IS NOT NULL"
        )
    )
    min_key, max_key = valid_df.agg(
        F.zeroifnull(F.min("place")), F.zeroifnull(F.max("place"))
    ).first()

    # Regular strata are shuffled once, before their rows are exploded. Only skewed strata are shuffled by node.
    n_bits = max((max_key - min_key).bit_length(), 1)
    regular_df, skewed_df = split_and_repartition_groups(
        valid_df, ["group", "stratum"], valid_df.count() * n_bits
    )
    node_window = Window.partitionBy(*_NODE_KEYS).orderBy("score")
    cumulative_df = _count_by_node_side(regular_df, min_key, n_bits).withColumns(
        {f"{side}_so_far": F.sum(side).over(node_window) for side in _SIDES}
    )
    if skewed_df is not None:
        running_totals = {
            f"{side}_so_far": running_total(F.col(side)) for side in _SIDES
        }
        cumulative_df = cumulative_df.unionByName(
            with_running_values(
                checkpoint(_count_by_node_side(skewed_df, min_key, n_bits)),
                ["score"],
                _NODE_KEYS,
                **running_totals,
            )
        )

    n_pairs = F.expr(
        "sum(double(early) * late_so_far + double(late) * (early_so_far - early))"
    )
    n_concordant = F.expr("sum(early * (late_so_far - late / 2))")
    totals = cumulative_df.groupBy("group").agg(
        n_pairs.alias("n_pairs"),
        F.try_divide(n_concordant, n_pairs).alias("concordance"),
    )
    return totals.where("n_pairs > 0").select("group.*", "n_pairs", "concordance")


def _count_by_node_side(df: DataFrame, min_key: int, n_bits: int) -> DataFrame:
    """Count, per node and score, the failures in the node's ``early`` half and all rows in its ``late`` half."""
    exploded_df = df.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(n_bits - 1)))
    )
    exploded_df = exploded_df.withColumn(
        "path", F.expr(f"shiftright(place - ({min_key}), bit)")
    )
    is_late = F.col("path") % 2 == 1
    exploded_df = exploded_df.where(is_late | (F.col("place") % 2 == 0)).withColumn(
        "above", F.shiftright("path", 1)
    )
    return exploded_df.groupBy(*_NODE_KEYS, "score").agg(
        F.count_if(~is_late).alias("early"), F.count_if(is_late).alias("late")
    )
