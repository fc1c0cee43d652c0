"""Schemas of the input tables, and helpers to read them from a data directory."""

from pyspark.sql import DataFrame, SparkSession

# The sixteen columns required for a report: five subject columns and eleven event columns.
SUBJECT_FIELDS = {
    "subject_id": "string",
    "randomisation_id": "bigint",
    "group_number": "bigint",
    "group_label": "string",
    "treatment_assignment": "string",
}
EVENT_FIELDS = {
    "pt": "string",
    "start_date": "date",
    "start_time": "string",
    "end_date": "date",
    "end_time": "string",
    "outcome": "string",
    "severity_label": "string",
    "causality_coded": "string",
    "aesi": "string",
    "sae": "string",
    "discontinuation": "string",
}
REPORT_FIELDS = SUBJECT_FIELDS | EVENT_FIELDS
REPORT_COLUMNS = tuple(REPORT_FIELDS)

# Tables that are also read as streams, which require an explicit schema.
FEED_FIELDS = {
    "ae_records": {
        "row_id": "bigint",
        "study_id": "bigint",
        **REPORT_FIELDS,
        "reported_term": "string",
        "narrative": "string",
        "entered_at": "timestamp_ntz",
    },
    "ae_changes": {
        "change_id": "bigint",
        "change_kind": "string",
        "changed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "row_id": "bigint",
        "study_id": "bigint",
        **REPORT_FIELDS,
    },
    "csv_lines": {"line_id": "bigint", "file_id": "bigint", "line_text": "string"},
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
