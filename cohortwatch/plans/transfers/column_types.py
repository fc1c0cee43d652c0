"""Infer whether a column holds integers, dates or strings from all of its values.

Spark's schema inference would read the id ``007`` as 7 and the partial date ``2020-03`` as a full date.
Here a single such value keeps the whole column a string, so values are always displayed as written.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TYPED_COLUMNS = ("group_number", "randomisation_id", "start_date", "end_date")

_INTEGER_PATTERN = r"\A-?(0|[1-9][0-9]*)\z"
_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def profile_columns(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group, with a struct per typed column: value, integer and date counts and ``column_type``."""
    return records.groupBy(*by).agg(
        *(_profile_column(name).alias(name) for name in TYPED_COLUMNS)
    )


def infer_column_types(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the result of :func:`profile_columns` to one row per group and ``column_name``."""
    unpivoted = profile_columns(records, by).unpivot(
        list(by), list(TYPED_COLUMNS), "column_name", "profile"
    )
    return unpivoted.select(*by, "column_name", "profile.*")


def infer_file_column_types(files: DataFrame, records: DataFrame) -> DataFrame:
    """Run :func:`infer_column_types` per file. Files without records get zero counts and string columns."""
    file_columns = files.select(
        "file_id", F.explode(F.lit(list(TYPED_COLUMNS))).alias("column_name")
    )
    profiles = file_columns.join(
        infer_column_types(records, ["file_id"]), ["file_id", "column_name"], "left"
    )
    return profiles.fillna(0).fillna("string", ["column_type"])


def is_integer(column: str) -> str:
    """Return a SQL predicate that checks whether the string column holds a bigint in canonical form."""
    return f"{column} RLIKE r'{_INTEGER_PATTERN}' AND try_cast({column} AS BIGINT) IS NOT NULL"


def _profile_column(name: str) -> Column:
    value = F.col(name)
    n_values = F.count(value)
    n_integers = F.count_if(F.expr(is_integer(name)))
    n_dates = F.count(F.when(value.rlike(_DATE_PATTERN), value.try_cast("date")))
    data_type = (
        F.when(n_values == 0, "string")
        .when(n_integers == n_values, "bigint")
        .when(n_dates == n_values, "date")
    )
    return F.struct(
        n_values.alias("n_values"),
        n_integers.alias("n_integers"),
        n_dates.alias("n_dates"),
        data_type.otherwise("string").alias("column_type"),
    )
