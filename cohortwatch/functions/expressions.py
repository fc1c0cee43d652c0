"""Small general-purpose expressions."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def nested_literal(value: list, data_type: DataType | str) -> Column:
    """Build a nested literal from one JSON string to avoid sending it to Spark element by element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def evaluate_once(value: Column) -> Column:
    """Prevent the optimizer from inlining ``value`` into each downstream filter or lambda."""
    return F.explode(F.array(value))


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.expr(f"sum(`{name}`) AS `{name}`") for name in names]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text so comparisons ignore case and surrounding spaces."""
    return F.lower(F.trim(text))


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    number = F.col(number) if isinstance(number, str) else number
    return F.when(F.abs(number.cast("double")) < float("inf"), number)


def days_between_inclusive(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the days from ``start_date`` to ``end_date``, inclusive."""
    return F.datediff(end_date, start_date) + 1
