"""Build the report's four tables from one input and publish them atomically."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.functions.flags import DEFAULT_FLAGS, Flag
from cohortwatch.plans.report import inputs, listing
from cohortwatch.plans.report.counts import MIN_SUBJECTS
from cohortwatch.plans.report.summaries import (
    SUMMARIES,
    SummaryTables,
    with_display_headings,
)
from cohortwatch.plans.transfers.parsing import QUARANTINE
from cohortwatch.session import run_concurrently
from cohortwatch.sources.store import Store, Table

TABLE_NAMES = ("table_1", "table_2", "table_3", "table_4")


class Report(Mapping[str, DataFrame]):
    """A mapping from the four table names to ordered DataFrames, built lazily on first access.

    ``table_1`` is the safety overview, ``table_2`` the subjects with each common term, ``table_3``
    the events of those terms and ``table_4`` the listing of all events. The first three have a
    column per cohort, so accessing them raises :class:`CohortFaultError` if there are ``faults``.
    """

    def __init__(
        self,
        records: DataFrame,
        summaries: SummaryTables,
        quarantine: DataFrame | None = None,
    ):
        self.records = records
        self.summaries = summaries
        self.quarantine = quarantine

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(name)
        spec = dict(zip(TABLE_NAMES, SUMMARIES)).get(name)
        table_df = (
            self.summaries.wide(spec) if spec else listing.with_headings(self.listing)
        )
        return with_display_headings(table_df)

    def __contains__(self, name: object) -> bool:
        return name in TABLE_NAMES

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_NAMES)

    def __len__(self) -> int:
        return len(TABLE_NAMES)

    @property
    def faults(self) -> DataFrame:
        return self.summaries.faults

    @cached_property
    def listing(self) -> DataFrame:
        return listing.event_listing(self.records)

    def lines(self) -> DataFrame:
        """Return all four tables as ``(table_no, row_no, line)``, even if there are cohort faults."""
        return to_delimited_lines(format_report(self.summaries, lambda: self.listing))

    def publish(self, output_dir: str | PathLike) -> None:
        """Write the four tables, replacing an earlier report only once all writes are complete."""
        self.summaries.check_cohorts()
        spark = self.records.sparkSession
        wide_tables, events = run_concurrently(
            spark,
            lambda: list(map(self.summaries.wide, SUMMARIES)),
            lambda: self.listing,
        )
        tables = dict(
            zip(map(Table, TABLE_NAMES), [*wide_tables, listing.with_headings(events)])
        )
        if self.quarantine is not None:
            tables[QUARANTINE] = self.quarantine
        Store(spark, output_dir).replace(tables, "report")


def create_report(
    source: DataFrame | str | PathLike,
    *,
    flags: Sequence[Flag] = DEFAULT_FLAGS,
    min_subjects: int = MIN_SUBJECTS,
    spark: SparkSession | None = None,
) -> Report:
    """Build the report from a flat DataFrame, or from a CSV file, directory or glob pattern.

    The input has one row per event, and one row with a null ``pt`` for each subject with no events.
    Column names may be in any style, and extra columns are ignored. ``flags`` define the rows of the
    overview; a term is shown in tables 2 and 3 if at least ``min_subjects`` subjects had it.

    Raises ``TypeError`` for any other source type, and ``MissingColumnsError`` listing every
    missing required column.
    """
    if isinstance(source, DataFrame):
        records = inputs.records_from_table(source)
        quarantine = None
    elif isinstance(source, (str, PathLike)):
        records, quarantine = inputs.records_from_csv(
            spark or SparkSession.active(), source
        )
    else:
        raise TypeError(
            f"Expected a Spark DataFrame or a path to CSV files, not {type(source).__name__}."
        )
    return Report(
        records,
        SummaryTables(records, flags=flags, min_subjects=min_subjects),
        quarantine,
    )


def read_report(
    spark: SparkSession, report_dir: str | PathLike
) -> dict[str, DataFrame]:
    """Read the four tables last published to ``report_dir``, with their rows and columns in order."""
    store = Store(spark, report_dir)
    commits = store.commits()
    return {
        name: with_display_headings(store.read(Table(name), commits).orderBy("row_no"))
        for name in TABLE_NAMES
    }


def format_report(
    summaries: SummaryTables,
    make_listing: Callable[[], DataFrame],
    by: Sequence[str] = (),
) -> DataFrame:
    """Union the summaries and the numbered listing as ``(table_no, row_no, fields)``, with headings in row 0."""
    rows, events = run_concurrently(summaries.spark, summaries.rows, make_listing)
    rows = rows.unionByName(summaries.heading_rows(listing.heading_fields()))
    return rows.unionByName(listing.format_listing_rows(events, by)).select(
        *by, "table_no", "row_no", "fields"
    )


def to_delimited_lines(formatted_rows: DataFrame) -> DataFrame:
    """Join each row's ``fields`` into a pipe-delimited ``line``, rendering nulls as empty strings."""
    return formatted_rows.withColumn("line", F.array_join("fields", "|", "")).drop(
        "fields"
    )
