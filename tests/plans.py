"""Helpers for inspecting shuffles in Spark query plans."""

import re

from pyspark.sql import DataFrame

from tests.test_jobs import get_query_plan


def max_fixed_partitions(df: DataFrame, key: str) -> int:
    """Return the largest partition count among shuffles on ``key`` that Spark cannot coalesce, or 0 if none exist."""
    partition_counts = re.findall(
        rf"hashpartitioning\({key}#.*, (\d+)\), REPARTITION_BY_NUM", get_query_plan(df)
    )
    return max(map(int, partition_counts), default=0)
