"""Pivot, unpivot and transpose tables with dynamic column names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_wide(
    long_df: DataFrame,
    ids: Sequence[str],
    key: str,
    value: str,
    fill: int | None = None,
) -> DataFrame:
    """Pivot to one column per distinct ``key``, sorted by key. Missing values are set to ``fill`` (default null).

    ``long_df`` must have at most one row per ``ids`` and ``key``. Spark limits the number of distinct keys to
    ``spark.sql.pivotMaxValues``. Keys may contain dots and other characters that need escaping in column names.
    """
    wide_df = long_df.groupBy(*ids).pivot(key).agg(F.first(value))
    if fill is None:
        return wide_df
    temp_names = [f"_{i}" for i in range(len(wide_df.columns))]
    return (
        wide_df.toDF(*temp_names)
        .fillna(fill, temp_names[len(ids) :])
        .toDF(*wide_df.columns)
    )


def to_long(wide_df: DataFrame, ids: Sequence[str], key: str, value: str) -> DataFrame:
    """Unpivot all columns except ``ids``, storing the column names in ``key`` and keeping null values."""
    return wide_df.unpivot(list(ids), None, key, value)


def transpose(wide_df: DataFrame, row_key: str, column_key: str) -> DataFrame:
    """Transpose a table, using the ``row_key`` values as column names and storing the old names in ``column_key``."""
    return to_wide(
        to_long(wide_df, [row_key], column_key, "_value"),
        [column_key],
        row_key,
        "_value",
    )
