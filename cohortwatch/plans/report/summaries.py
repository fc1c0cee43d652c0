"""Summary tables 1 to 3: crosstabs of items by cohort, as counts and as count-and-percent cells."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.cells import count_percent_cell
from cohortwatch.functions.cohorts import ALL
from cohortwatch.functions.expressions import alias_columns
from cohortwatch.functions.flags import DEFAULT_FLAGS, Flag
from cohortwatch.operators.crosstab import CohortColumns, Crosstab
from cohortwatch.operators.ordering import number_rows
from cohortwatch.plans.populations import filter_cohort_members, pool_placebo
from cohortwatch.plans.report import counts, labels
from cohortwatch.sources.workspace import checkpoint, stage

_MAX_REPORTED_ERRORS = 100
_HEADING = "heading"


@dataclass(frozen=True)
class SummarySpec:
    """Summary table definition: its number, first column heading, measure column and total row label."""

    number: int
    heading: str
    measure: str
    total: str


OVERVIEW = SummarySpec(1, "item", "n_subjects", "Number of subjects")
SUBJECT_INCIDENCE = SummarySpec(2, "pt", "n_subjects", "Number of subjects")
EVENT_FREQUENCY = SummarySpec(3, "pt", "n_events", "Number of adverse events")
SUMMARIES = (OVERVIEW, SUBJECT_INCIDENCE, EVENT_FREQUENCY)


class CohortFaultError(ValueError):
    """Raised when invalid keys or labels prevent pivoting cohorts into columns.

    ``table`` has one row per fault, ``total`` is the fault count, and ``faults`` holds the first 100 messages.
    """

    def __init__(self, faults_df: DataFrame):
        self.table = faults_df
        self.total = faults_df.count()
        self.faults = [
            message
            for (message,) in faults_df.select("message")
            .orderBy("message")
            .take(_MAX_REPORTED_ERRORS)
        ]
        suffix = (
            f"; and {self.total - len(self.faults)} more"
            if self.total > len(self.faults)
            else ""
        )
        rule = "Cohort keys and labels must be present and one-to-one"
        super().__init__(
            f"{rule}. Faults ({self.total}): {'; '.join(self.faults)}{suffix}"
        )


class SummaryTables:
    """Build any of tables 1 to 3, either across all of ``records_df`` or per ``by`` group.

    The overview counts the subjects matching each of ``flags``. The other two tables count subjects
    and events for each term with at least ``min_subjects`` subjects. Denominators are computed before
    rare terms are filtered out. Rows are sorted by their "All" count descending, then by name.
    ``checks`` are additional flags evaluated in the same pass and exposed only in ``groups``.
    """

    def __init__(
        self,
        records_df: DataFrame,
        tables: Sequence[SummarySpec] = SUMMARIES,
        by: Sequence[str] = (),
        flags: Sequence[Flag] = DEFAULT_FLAGS,
        min_subjects: int = counts.MIN_SUBJECTS,
        checks: Sequence[Flag] = (),
    ):
        self.spark = records_df.sparkSession
        self.tables = tuple(tables)
        self._records = records_df
        self._by = tuple(by)
        self._flags = tuple(flags) if OVERVIEW in tables else ()
        self._min_subjects = min_subjects
        self._checks = tuple(checks)

    def cells(self, clustered: bool = False) -> DataFrame:
        """Return the cells in long format, with one row per table, item and cohort.

        ``clustered`` range-partitions by group before exploding, so items are shuffled rather than cells.
        """
        crosstab = self._crosstab
        if clustered:
            crosstab = crosstab.transform(
                lambda df: df.repartitionByRange(*self._by, "table_no", "row_no")
            )
        cells_df = crosstab.cells().withColumn(
            "denom", _denominator(F.col("n_subjects"), F.col("n_events"))
        )
        cell_col = count_percent_cell("n", "denom").alias("cell")
        return cells_df.select(
            *self._by,
            "table_no",
            "item",
            "is_total",
            "cohort",
            "label",
            "n",
            "denom",
            cell_col,
            "row_no",
            "col_no",
        )

    def rows(self) -> DataFrame:
        """Return each formatted table row as a ``fields`` array. Heading rows have ``row_no`` 0."""
        body_df = self._crosstab.rendered(_format_cell)
        body_df = body_df.selectExpr(
            *self._by, "table_no", "row_no", "array_prepend(cells, item) AS fields"
        )
        headings = {
            spec.number: F.array_prepend("columns.label", F.lit(spec.heading))
            for spec in self.tables
        }
        return self.heading_rows(headings).unionByName(body_df)

    def heading_rows(self, headings: dict[int, Column]) -> DataFrame:
        """Return the heading row (row 0) of each given table number, for every report with at least one cohort."""
        structs = [
            F.struct(*alias_columns({"table_no": F.lit(table_no), "fields": fields}))
            for table_no, fields in headings.items()
        ]
        return self._columns.arrays.select(
            *self._by, F.inline(F.array(*structs))
        ).withColumn("row_no", F.expr("0L"))

    def wide(self, spec: SummarySpec) -> DataFrame:
        """Return a sorted wide-format table for storage: ``row_no``, the item, one column per cohort, then "All".

        Cohort columns are named by label. Parquet cannot store names that differ only in case, so a colliding
        name gets a numeric suffix and the label is kept in column metadata for :func:`with_display_headings`.
        """
        if self._by:
            raise ValueError(
                "Each group has cohorts of its own, so there is no single wide table."
            )
        self.check_cohorts()
        table = self._crosstab.transform(
            lambda df: df.where(F.col("table_no") == spec.number)
        )
        table = table.rendered(_format_cell, order=["row_no"])
        wide_df = table.selectExpr(
            "row_no", "item", *(f"cells[{i}]" for i in range(len(self._headings)))
        )
        return _with_unique_names(wide_df, ["row_no", spec.heading, *self._headings])

    @cached_property
    def faults(self) -> DataFrame:
        """All faults that prevent using the labels as wide table headings; see :func:`labels.find_label_faults`."""
        return labels.find_label_faults(self.label_uses, self._by)

    def check_cohorts(self) -> None:
        if self._has_faults:
            raise CohortFaultError(self.faults)

    @property
    def label_uses(self) -> DataFrame:
        return self._tallied("label").select(*self._by, "cohort", "label", "n_records")

    @property
    def groups(self) -> DataFrame:
        """One row per non-empty ``by`` group, with its record count and whether all its subjects pass each check."""
        check_aggs = [
            F.bool_and(F.col(check.name) == F.col("n_subjects")).alias(check.name)
            for check in self._checks
        ]
        return (
            self._tallied("cohort")
            .groupBy(*self._by)
            .agg(F.sum("n_records").alias("n_records"), *check_aggs)
        )

    @cached_property
    def _has_faults(self) -> bool:
        return not self.faults.isEmpty()

    @cached_property
    def _headings(self) -> list[str]:
        """Cohort labels in column order. They define the schema, so they are collected to the driver without a limit."""
        columns = (
            self._columns.listed
            or self._columns.frame.orderBy("_is_all", "cohort")
            .select("label")
            .collect()
        )
        return [column.label for column in columns] or [ALL]

    @cached_property
    def _tallies(self) -> DataFrame:
        include_terms = self.tables != (OVERVIEW,)
        counts_df = counts.compute_report_counts(
            pool_placebo(self._records),
            self._by,
            self._flags + self._checks,
            include_terms,
        )
        # Grouped reports have many term rows, so partition by kind to let queries on other kinds skip them.
        return stage(counts_df, "kind") if self._by else checkpoint(counts_df)

    def _tallied(self, kind: str) -> DataFrame:
        return self._tallies.where(F.col("kind") == kind)

    @cached_property
    def _columns(self) -> CohortColumns:
        count_cols = ["n_subjects", "n_events", *(flag.name for flag in self._flags)]
        sum_exprs = [
            F.expr(f"sum(IF(kind = 'cohort', `{name}`, 0)) AS `{name}`")
            for name in count_cols
        ]
        cohorts = self._tallies.where("kind <> 'term' AND cohort IS NOT NULL").groupBy(
            *self._by, "cohort"
        )
        cohorts = cohorts.agg(F.min("label").alias("label"), *sum_exprs)
        return CohortColumns(
            cohorts, self._by, facts=["label", "n_subjects", "n_events"]
        )

    def _common_terms(self) -> DataFrame:
        terms_df = self._tallied("term").where("pt IS NOT NULL AND cohort IS NOT NULL")
        if self._min_subjects == 2:
            return counts.filter_multi_subject_terms(terms_df, self._by)
        common_terms_df = counts.common_terms(
            filter_cohort_members(self._records), self._by, self._min_subjects
        )
        return terms_df.join(common_terms_df, [*self._by, "pt"], "left_semi")

    @cached_property
    def _crosstab(self) -> Crosstab:
        """A single crosstab of all tables' items, so the tables share each scan of the records."""
        item_structs = [
            _item_struct(spec, F.lit(spec.total), spec.measure, is_total=True)
            for spec in self.tables
        ]
        item_structs += [
            _item_struct(OVERVIEW, F.lit(flag.label), flag.name) for flag in self._flags
        ]
        items_df = self._columns.cohorts.select(
            *self._by, "cohort", F.inline(F.array(*item_structs))
        )
        if term_structs := [
            _item_struct(spec, F.col("pt"), spec.measure)
            for spec in self.tables
            if spec != OVERVIEW
        ]:
            items_df = items_df.unionByName(
                self._common_terms().select(
                    *self._by, "cohort", F.inline(F.array(*term_structs))
                )
            )
        return Crosstab.of(
            items_df, self._columns, ["table_no", "item", "is_total"], ["n"]
        ).transform(self._numbered)

    def _numbered(self, items_df: DataFrame) -> DataFrame:
        sort_cols = [F.desc("n"), "item", F.desc("is_total")]
        partition_cols = [*self._by, "table_no"]
        if self.tables == (OVERVIEW,):
            return checkpoint(
                number_rows(
                    items_df,
                    sort_cols,
                    partition_cols,
                    largest_group=len(self._flags) + 1,
                )
            )
        items_df = checkpoint(items_df)
        return number_rows(
            items_df, sort_cols, partition_cols, largest_group=items_df.count()
        )


def with_display_headings(stored_df: DataFrame) -> DataFrame:
    """Prepare a stored table for display: drop ``row_no`` and restore the original cohort labels as column names."""
    display_df = stored_df.drop("row_no")
    return display_df.toDF(
        *(field.metadata.get(_HEADING, field.name) for field in display_df.schema)
    )


def _with_unique_names(df: DataFrame, headings: Sequence[str]) -> DataFrame:
    names, used_names = [], set()
    for position, name in enumerate(headings):
        while name.lower() in used_names or name.upper() in used_names:
            name = f"{name} ({position})"
        names.append(name)
        used_names |= {name.lower(), name.upper()}
    if names == list(headings):
        return df.toDF(*names)
    columns = (
        df[i].alias(name, metadata={_HEADING: headings[i]})
        for i, name in enumerate(names)
    )
    return df.select(*columns)


def _item_struct(
    spec: SummarySpec, item_name: Column, count_col: str, is_total: bool = False
) -> Column:
    """Build the struct for one item. ``is_total`` distinguishes the total row from a term with the same name."""
    return F.struct(
        F.lit(spec.number).alias("table_no"),
        item_name.alias("item"),
        F.lit(is_total).alias("is_total"),
        F.col(count_col).alias("n"),
    )


def _format_cell(counted: Column) -> Column:
    """Format a count-and-percent cell. Zero counts are common, so their text is computed once rather than per cell."""
    n = counted["n"]
    denom = _denominator(counted["n_subjects"], counted["n_events"])
    zero_cell = count_percent_cell(F.lit(0), F.lit(1))
    return F.when((n == 0) & (denom > 0), zero_cell).otherwise(
        count_percent_cell(n, denom)
    )


def _denominator(n_subjects: Column, n_events: Column) -> Column:
    return F.when(F.col("table_no") == EVENT_FREQUENCY.number, n_events).otherwise(
        n_subjects
    )
