"""Helpers for comparing Spark results with DuckDB queries over the same input tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = "ae_records ae_changes csv_files csv_lines subjects studies term_dictionary term_baskets".split()


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str | Path, at_least: int = 0
) -> None:
    """Assert that ``result`` matches ``sql`` in schema and rows, ignoring row order, and has ``at_least`` rows or more."""
    with connect_duckdb(data_dir) as connection:
        actual = result.toArrow()
        expected = connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert [_normalize_type(field.type) for field in actual.schema] == [
        _normalize_type(field.type) for field in expected.schema
    ]
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows) >= at_least


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted((tuple(row) for row in df.collect()), key=repr)


def _normalize_type(data_type: pa.DataType):
    if pa.types.is_list(data_type):
        return [_normalize_type(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return [(field.name, _normalize_type(field.type)) for field in data_type]
    return data_type


def _sorted_rows(table: pa.Table) -> list[tuple]:
    non_float_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: repr(
            [row[i] for i in non_float_indices] + _rounded_floats(row)
        ),
    )


def _rounded_floats(row: tuple) -> list[str]:
    return [f"{value:.6g}" for value in row if isinstance(value, float)]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
