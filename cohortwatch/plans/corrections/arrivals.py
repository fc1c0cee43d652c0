"""Split a backlog of changes into batches ordered by ``received_at``."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_arrival(changes: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split changes by arrival time into batches of roughly equal size."""
    return split_at_cutoffs(changes, compute_arrival_cutoffs(changes, n_batches))


def compute_arrival_cutoffs(changes: DataFrame, n_batches: int) -> list[str]:
    """Return the end timestamps of ``n_batches`` roughly equal batches, excluding the last."""
    quantiles = [batch / n_batches for batch in range(1, n_batches + 1)]
    cutoffs = changes.agg(
        F.percentile_approx("received_at", quantiles, 50 * n_batches).cast(
            "array<string>"
        )
    ).first()[0]
    return (cutoffs or [])[:-1]


def split_at_cutoffs(changes: DataFrame, cutoffs: Sequence[str]) -> list[DataFrame]:
    """Return one batch ending at each cutoff (inclusive), plus a final batch of later changes."""
    upper_bounds = [
        F.col("received_at") <= F.lit(cutoff).cast("timestamp_ntz")
        for cutoff in cutoffs
    ]
    return [
        changes.where(~up_to_start & up_to_end)
        for up_to_start, up_to_end in pairwise(
            [F.lit(False), *upper_bounds, F.lit(True)]
        )
    ]
