"""Parse raw CSV lines into records, using each file's own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions import csv_text
from cohortwatch.functions.expressions import evaluate_once, nested_literal
from cohortwatch.functions.names import clean_names
from cohortwatch.operators.skew import skew_aware_join, ensure_parallelism
from cohortwatch.sources.store import Store, Table
from cohortwatch.sources.tables import REPORT_COLUMNS
from cohortwatch.sources.workspace import checkpoint, stage

RECORDS = Table("records")
QUARANTINE = Table("quarantine")
LINES = Table("lines", partition_by="status")

# Possible parse statuses of a line.
RECORD = "record"
EMPTY = "empty"
UNKNOWN_FILE = "unknown_file"
UNCLOSED_QUOTE = "unclosed_quote"
TOO_FEW_FIELDS = "too_few_fields"
TOO_MANY_FIELDS = "too_many_fields"
MALFORMED_STATUSES = (UNCLOSED_QUOTE, TOO_FEW_FIELDS, TOO_MANY_FIELDS)


def parse_header_names(files: DataFrame) -> DataFrame:
    """Parse each distinct ``header_text`` once into an array of clean ``names``, as most files share a header."""
    headers = files.select("header_text").distinct()
    headers = headers.withColumn(
        "names", evaluate_once(csv_text.parse_header(F.col("header_text")))
    )
    return headers.withColumn("names", evaluate_once(clean_names(F.col("names"))))


def with_clean_names(files: DataFrame) -> DataFrame:
    return skew_aware_join(files, checkpoint(parse_header_names(files)), "header_text")


def file_layouts(files: DataFrame) -> DataFrame:
    """Return each file's ``n_fields``, report column ``positions`` and sorted ``missing_columns``."""
    required_cols = nested_literal(REPORT_COLUMNS, "array<string>")
    layouts = with_clean_names(files).select(
        "file_id",
        F.size("names").alias("n_fields"),
        F.transform(
            required_cols,
            lambda name: (F.array_position("names", name) - 1).cast("int"),
        ).alias("positions"),
        F.sort_array(F.array_except(required_cols, "names")).alias("missing_columns"),
    )
    return checkpoint(layouts)


def parse_lines(lines: DataFrame, layouts: DataFrame, keep: bool = False) -> DataFrame:
    """Assign each line a ``status`` and parse valid records into the sixteen report columns as strings.

    Columns missing from a file are null. Values are trimmed of spaces and tabs, and become null if they
    are then empty or ``NA``. ``line_text`` is retained only for lines that are not valid records. With
    ``keep``, the result is materialized eagerly for callers that read it more than once.
    """
    text, fields = F.col("line_text"), F.col("fields")
    tokenized = skew_aware_join(
        ensure_parallelism(lines, "file_id", "line_id"),
        layouts.drop("missing_columns"),
        "file_id",
        "left",
    )
    tokenized = tokenized.withColumn(
        "fields",
        evaluate_once(F.when(F.isnotnull("n_fields"), csv_text.split_fields(text))),
    )
    status = (
        F.when(text == "", EMPTY)
        .when(F.isnull("n_fields"), UNKNOWN_FILE)
        .when(csv_text.is_unclosed(fields), UNCLOSED_QUOTE)
        .when(csv_text.count_fields(fields) < F.col("n_fields"), TOO_FEW_FIELDS)
        .when(csv_text.count_fields(fields) > F.col("n_fields"), TOO_MANY_FIELDS)
        .otherwise(RECORD)
    )
    classified = tokenized.withColumn("status", evaluate_once(status))
    classified = classified.withColumns(
        {
            "positions": F.when(is_record(), F.col("positions")),
            "line_text": F.when(~is_record(), text),
        }
    )
    line_cols = ["file_id", "line_id", "status", "line_text"]
    field_exprs = {
        name: F.expr(f"get(fields, get(positions, {i}))")
        for i, name in enumerate(REPORT_COLUMNS)
    }
    unescaped = classified.select(
        *line_cols,
        *(csv_text.unescaped(field).alias(name) for name, field in field_exprs.items()),
    )
    parsed = unescaped.withColumns(
        {name: csv_text.null_if_missing(F.col(name)) for name in REPORT_COLUMNS}
    )
    return stage(parsed, "status") if keep else parsed


def is_record() -> Column:
    return F.col("status") == RECORD


def is_malformed() -> Column:
    return F.col("status").isin(*MALFORMED_STATUSES)


def records(parsed: DataFrame) -> DataFrame:
    return parsed.where(is_record()).drop("status", "line_text")


def quarantine(parsed: DataFrame) -> DataFrame:
    """Return the non-empty lines that are not valid records, with their raw text and quarantine ``reason``."""
    rejected = parsed.where(~F.col("status").isin(RECORD, EMPTY))
    return rejected.selectExpr("file_id", "line_id", "status AS reason", "line_text")


def load_records(files: DataFrame, lines: DataFrame, store: Store) -> None:
    """Write ``LINES`` in a single pass, with one partition for valid records and one per quarantine reason.

    Partition pruning lets :func:`records` and :func:`quarantine` scan only their own partitions of that table.
    """
    store.replace(
        {
            LINES: parse_lines(lines, file_layouts(files)).where(
                F.col("status") != EMPTY
            )
        },
        "scan",
    )
