"""Build the four report tables for every accepted file, in a few passes shared across all files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.functions.flags import Flag
from cohortwatch.operators.skew import skew_aware_join
from cohortwatch.plans.populations import filter_cohort_members
from cohortwatch.plans.report.listing import number_events
from cohortwatch.plans.report.publishing import TABLE_NAMES, format_report
from cohortwatch.plans.report.summaries import SummaryTables
from cohortwatch.plans.transfers import parsing
from cohortwatch.plans.transfers.column_types import is_integer
from cohortwatch.plans.transfers.validation import REJECTIONS, find_rejections
from cohortwatch.session import run_concurrently
from cohortwatch.sources.csv_files import Paths, read_csv_files
from cohortwatch.sources.store import Store, Table
from cohortwatch.sources.workspace import checkpoint

FILES = Table("files")
REPORTS = Table("reports")

# Predicates that check whether each listing sort column is numeric. Pooling placebo turns cohort keys into strings.
_NUMERIC_CONDITIONS = {
    "cohort": f"NOT pooled AND (cohort IS NULL OR {is_integer('cohort')})",
    **{
        name: f"{name} IS NULL OR {is_integer(name)}"
        for name in ("randomisation_id", "start_date")
    },
}


def report_csv_files(spark: SparkSession, paths: Paths, store: Store) -> None:
    """Run :func:`report_transfers` on the CSV files, directories or glob patterns in ``paths``."""
    report_transfers(*read_csv_files(spark, paths), store)


def report_transfers(files: DataFrame, lines: DataFrame, store: Store) -> None:
    """Publish a report for each accepted file, along with the rejections and quarantined lines.

    Cohorts vary between files, so the tables are stored as ``(file_id, table_no, row_no, fields)``
    with the header in row 0. :func:`read_file_report` expands one file's tables back into columns.
    """
    by = ["file_id"]
    layouts = parsing.file_layouts(files)
    parsed = parsing.parse_lines(lines, layouts, keep=True)
    records = parsing.records(parsed)
    checks = [
        Flag(f"numeric_{name}", name, condition, every_row=True)
        for name, condition in _NUMERIC_CONDITIONS.items()
    ]
    summaries = SummaryTables(records, by=by, checks=checks)
    label_counts = summaries.label_uses
    rejections, reports = run_concurrently(
        store.spark,
        lambda: find_rejections(layouts, label_counts),
        lambda: format_report(
            summaries,
            lambda: _build_listings(records, checkpoint(summaries.groups)),
            by,
        ),
    )
    tables = {
        FILES: files,
        REPORTS: skew_aware_join(
            reports, rejections.select(*by).distinct(), by, "left_anti", costly=True
        ),
        REJECTIONS: rejections,
        parsing.QUARANTINE: parsing.quarantine(parsed),
    }
    store.replace(tables, "reports")


def read_file_report(store: Store, file_id: int) -> dict[str, DataFrame]:
    """Return a file's four report tables by name, ordered and with string columns; empty if it has no report."""
    report = store.read(REPORTS).where(F.col("file_id") == file_id)
    tables = {}
    for table_no, headers in sorted(
        report.where("row_no = 0").select("table_no", "fields").collect()
    ):
        body = report.where(
            (F.col("table_no") == table_no) & (F.col("row_no") > 0)
        ).orderBy("row_no")
        expanded = body.selectExpr(*(f"fields[{i}]" for i in range(len(headers))))
        tables[TABLE_NAMES[table_no - 1]] = expanded.toDF(*headers)
    return tables


def _build_listings(records: DataFrame, file_stats: DataFrame) -> DataFrame:
    """Assign row numbers to each file's events, sorting according to that file's column types.

    Each sort column is preceded by its numeric cast, which is null for all rows of a file where the
    column is not numeric. Complete dates need no cast, as they sort the same as strings and as dates.
    """
    sort_cols = list(_NUMERIC_CONDITIONS)
    numeric_keys = {
        f"{name}_number": F.expr(
            f"IF(numeric_{name}, try_cast({name} AS BIGINT), NULL)"
        )
        for name in sort_cols
    }
    order_by = [key for name in sort_cols for key in (f"{name}_number", name)]
    with_sort_keys = skew_aware_join(
        filter_cohort_members(records), file_stats, "file_id"
    ).withColumns(numeric_keys)
    max_file_records = file_stats.agg(F.max("n_records")).first()[0] or 0
    return number_events(
        with_sort_keys, [*order_by, "line_id"], ["file_id"], max_file_records
    )
