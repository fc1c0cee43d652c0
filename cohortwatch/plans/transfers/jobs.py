"""CSV transfer jobs over the ``csv_files`` and ``csv_lines`` tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.plans.report.publishing import to_delimited_lines
from cohortwatch.plans.transfers import (
    comparison,
    loading,
    parsing,
    reporting,
    validation,
)
from cohortwatch.plans.transfers.column_types import infer_file_column_types
from cohortwatch.sources.store import get_output_store
from cohortwatch.sources.tables import read_table, read_tables


def clean_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each file's raw header into unique snake_case column names."""
    files = parsing.with_clean_names(read_table(spark, data_dir, "csv_files"))
    names = files.selectExpr("file_id", "posexplode(names)")
    return names.selectExpr("file_id", "pos + 1 AS col_no", "col AS clean_name")


def csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load files with different layouts into one table of the report columns, quarantining malformed lines."""
    store = get_output_store(spark, output_dir, "transfer-records")
    parsing.load_records(*_transfers(spark, data_dir), store)
    return parsing.records(store.read(parsing.LINES))


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each file's id and date columns hold integers, dates or strings."""
    files, lines = _transfers(spark, data_dir)
    records = parsing.records(parsing.parse_lines(lines, parsing.file_layouts(files)))
    return infer_file_column_types(files, records)


def csv_file_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept or reject each file, and log its missing columns and invalid cohorts."""
    result = validation.validate(*_transfers(spark, data_dir))
    get_output_store(spark, output_dir, "refusals").replace(
        {validation.REJECTIONS: result.refusals}
    )
    return result.verdicts()


def csv_latest_transfer_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace each trial's stored records with its latest valid transfer, and summarize the stored cohorts."""
    store = get_output_store(spark, output_dir, "trials")
    loading.load_transfers(*_transfers(spark, data_dir), store)
    return loading.summarize_stored_cohorts(store)


def csv_transfer_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subjects with records added or removed between consecutive transfers of a trial."""
    return comparison.find_changed_subjects(*_transfers(spark, data_dir))


def ae_report_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and validate each transfer, infer its column types, and publish its four report tables if accepted."""
    store = get_output_store(spark, output_dir, "transfer-reports")
    reporting.report_transfers(*_transfers(spark, data_dir), store)
    return to_delimited_lines(store.read(reporting.REPORTS))


def _transfers(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "csv_files", "csv_lines")
