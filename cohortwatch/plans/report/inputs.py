"""Load and validate the report's flat input from a DataFrame or from CSV files."""

import re
from collections.abc import Iterable, Sequence
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.functions.expressions import nested_literal
from cohortwatch.functions.names import clean_names
from cohortwatch.plans.transfers import parsing
from cohortwatch.plans.transfers.column_types import infer_column_types
from cohortwatch.sources.csv_files import read_csv_files
from cohortwatch.sources.tables import REPORT_COLUMNS

_CLEAN_NAME_PATTERN = re.compile(r"[a-z][a-z0-9]*(_[a-z0-9]+)*")

# Columns that are compared as strings, regardless of their input type.
_TEXT_COMPARISON_COLUMNS = (
    "treatment_assignment",
    "pt",
    "outcome",
    "causality_coded",
    "aesi",
    "sae",
    "discontinuation",
)


class MissingColumnsError(ValueError):
    """Raised when the input lacks required columns; ``columns`` lists all of them."""

    def __init__(self, columns: Iterable[str]):
        self.columns = sorted(columns)
        super().__init__(f"Missing required columns: {', '.join(self.columns)}")


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename the columns to unique snake_case names, using the same rules as for CSV headers."""
    names = df.columns
    if len(set(names)) == len(names) and all(map(_CLEAN_NAME_PATTERN.fullmatch, names)):
        return df
    cleaned_names = (
        df.sparkSession.range(1)
        .select(clean_names(nested_literal(names, "array<string>")))
        .first()[0]
    )
    return df.toDF(*cleaned_names)


def records_from_table(df: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Clean the column names and validate that the report columns and those in ``also`` are present."""
    df = clean_column_names(df)
    if missing := {*also, *REPORT_COLUMNS} - set(df.columns):
        raise MissingColumnsError(missing)
    return df.withColumns(
        {name: F.expr(f"string({name})") for name in _TEXT_COMPARISON_COLUMNS}
    )


def records_from_csv(
    spark: SparkSession, path: str | PathLike
) -> tuple[DataFrame, DataFrame]:
    """Read a CSV file, directory or glob pattern, and return the typed records and the malformed lines.

    All files are treated as one dataset. ID and date columns are cast to numbers or dates only if all
    their values parse, and ``row_id`` preserves the line order.
    """
    files, lines = read_csv_files(spark, path)
    layouts = parsing.file_layouts(files)
    if files.isEmpty():
        raise MissingColumnsError(REPORT_COLUMNS)
    if missing := layouts.select(F.explode("missing_columns")).distinct().collect():
        raise MissingColumnsError(name for (name,) in missing)
    parsed = parsing.parse_lines(lines, layouts, keep=True)
    records = parsing.records(parsed)
    inferred_types = (
        infer_column_types(records).select("column_name", "column_type").collect()
    )
    casts = {
        name: F.col(name).try_cast(data_type) for name, data_type in inferred_types
    }
    return records.withColumns(
        {**casts, "row_id": F.struct("file_id", "line_id")}
    ), parsing.quarantine(parsed)
