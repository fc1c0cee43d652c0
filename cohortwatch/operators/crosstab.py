"""Zero-filled crosstabs of items by cohort, with an "All" total column.

The dense grid is many times larger than the underlying counts, so shuffling it is avoided. Each item is
one Spark row with its non-zero cells in a map. Items are filtered and ranked in this sparse form,
and the grid is expanded only in the final projection.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cohortwatch import limits
from cohortwatch.functions.cohorts import ALL
from cohortwatch.functions.expressions import nested_literal, alias_columns, sum_columns
from cohortwatch.operators.ordering import number_rows
from cohortwatch.operators.skew import skew_aware_join
from cohortwatch.sources.workspace import checkpoint


def with_all_margin(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add an "All" cohort for each ``keys`` group, summing the remaining columns across cohorts.

    This is a sum rather than a distinct count, so a subject in two cohorts is counted twice in "All".
    """
    measures = [name for name in counts.columns if name not in (*keys, "cohort")]
    exploded_df = counts.withColumn("cohort", F.explode(F.array("cohort", F.lit(ALL))))
    return exploded_df.groupBy(*keys, "cohort").agg(*sum_columns(measures))


class CohortColumns:
    """The columns of a crosstab: cohorts in lexicographic order, then "All". Each ``by`` group is a separate table.

    ``cohorts`` has one row per ``by`` group and ``cohort``, with an optional ``label``. The remaining columns are
    numeric, such as denominators, and are summed for "All". ``facts`` selects the cohort attributes to include
    in each cell and defaults to all of them.
    """

    def __init__(
        self,
        cohorts: DataFrame,
        by: Sequence[str] = (),
        facts: Sequence[str] | None = None,
    ):
        self.by = tuple(by)
        self.facts = list(
            facts or (name for name in cohorts.columns if name not in (*by, "cohort"))
        )
        label_cols = [name for name in ("cohort", "label") if name in cohorts.columns]
        exploded_df = cohorts.withColumn(
            "_is_all", F.expr("explode(array(false, true))")
        )
        exploded_df = exploded_df.withColumns(
            {
                name: F.when(F.col("_is_all"), ALL).otherwise(F.col(name))
                for name in label_cols
            }
        )
        numeric_cols = [
            name for name in cohorts.columns if name not in (*by, *label_cols)
        ]
        totals = checkpoint(
            exploded_df.groupBy(*by, "_is_all", *label_cols).agg(
                *sum_columns(numeric_cols)
            )
        )
        self.cohorts = totals.where("NOT _is_all").drop("_is_all")
        self.frame = totals.select(*by, "_is_all", "cohort", *self.facts)
        self._limit = limits.MAX_COHORT_COLUMNS.of(cohorts.sparkSession) + 1

    @cached_property
    def listed(self) -> list[Row] | None:
        """The ordered columns collected to the driver, or ``None`` if ``by`` is set or there are too many cohorts."""
        if self.by:
            return None
        rows = self.frame.orderBy("_is_all", "cohort").take(self._limit + 1)
        return rows if len(rows) <= self._limit else None

    @cached_property
    def fit_one_row(self) -> bool:
        if not self.by:
            return self.listed is not None
        return (
            self.frame.groupBy(*self.by)
            .count()
            .where(F.col("count") > self._limit)
            .isEmpty()
        )

    @cached_property
    def arrays(self) -> DataFrame:
        """One row per table, with its ordered columns in the ``columns`` array."""
        column_struct = F.struct("_is_all", "cohort", *self.facts)
        arrays = self.frame.groupBy(*self.by).agg(
            F.sort_array(F.collect_list(column_struct)).alias("columns")
        )
        return checkpoint(arrays) if self.by else arrays.where("size(columns) > 0")

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the corresponding table's ``columns`` array to each row."""
        if self.by:
            return skew_aware_join(df, self.arrays, self.by, costly=True)
        columns = [column.asDict() for column in self.listed]
        return df.withColumn(
            "columns", nested_literal(columns, ArrayType(self.frame.schema))
        )

    def pair_with(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per ``column`` of its table, with ``col_no``. Supports any number of columns."""
        numbered_df = number_rows(self.frame, ["_is_all", "cohort"], self.by, "col_no")
        columns_df = numbered_df.select(
            *self.by,
            "col_no",
            F.struct("_is_all", "cohort", *self.facts).alias("column")
        )
        if self.by:
            df = skew_aware_join(
                df,
                self.frame.groupBy(*self.by).agg(F.count("*").alias("_width")),
                self.by,
            )
        else:
            df = df.withColumn("_width", F.lit(self.frame.count()))
        exploded_df = df.withColumn(
            "col_no", F.expr("explode(sequence(1L, _width))")
        ).drop("_width")
        return exploded_df.join(columns_df, [*self.by, "col_no"])


@dataclass(frozen=True)
class Crosstab:
    """Counts by item and cohort. ``rows`` has one row per item, whose measure columns hold the "All" totals."""

    rows: DataFrame
    counts: DataFrame
    columns: CohortColumns
    keys: tuple[str, ...]
    measures: tuple[str, ...]

    @classmethod
    def of(
        cls,
        counts: DataFrame,
        columns: CohortColumns,
        item_keys: Sequence[str],
        measures: Sequence[str],
        **facts: Column
    ) -> "Crosstab":
        """Build a crosstab from ``counts``, which must have at most one row per table, item and ``cohort``.

        ``facts`` are additional per-item aggregates, included in each of the item's cells.
        """
        keys = (*columns.by, *item_keys)
        if columns.fit_one_row:
            facts["_cells"] = F.map_from_entries(
                F.collect_list(F.struct("cohort", F.struct(*measures)))
            )
        items_df = counts.groupBy(*keys).agg(
            *sum_columns(measures), *alias_columns(facts)
        )
        return cls(items_df, counts, columns, keys, tuple(measures))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Crosstab":
        """Apply ``func`` to the item rows, for example to filter them or add a rank."""
        return replace(self, rows=func(self.rows))

    def including(self, items_df: DataFrame) -> "Crosstab":
        """Return a crosstab of exactly the items in ``items_df``, filling missing counts with zero."""
        return self.transform(
            lambda df: items_df.join(df, list(self.keys), "left").fillna(
                0, list(self.measures)
            )
        )

    def cells(self, margin: bool = True) -> DataFrame:
        """Return one row per item and column, with ``cohort``, ``col_no``, the cohort attributes and the measures.

        The "All" column is omitted if ``margin`` is false.
        """
        if self.columns.fit_one_row:
            grid_df = self.columns.attach(self.rows).select(
                "*", F.posexplode("columns").alias("_at", "column")
            )
            grid_df = grid_df.selectExpr(
                "*", "_at + 1 AS col_no", "_cells[column.cohort] AS _cell"
            )
        else:
            join_key = F.struct(*self.keys, "cohort").alias("_place")
            sparse_cells = self.counts.select(
                join_key, F.struct(*self.measures).alias("_cell")
            )
            grid_df = self.columns.pair_with(self.rows).withColumn(
                "_place", F.struct(*self.keys, "column.cohort")
            )
            grid_df = grid_df.join(sparse_cells, "_place", "left")
        if not margin:
            grid_df = grid_df.where("NOT column._is_all")
        fields = self._cell_fields(F.col("column"), F.col("_cell"))
        return grid_df.select(*self._item_columns, F.col("col_no").cast("int"), *fields)

    def rendered(
        self, render_cell: Callable[[Column], Column], order: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per item, with a ``cells`` array of its rendered cells in column order.

        ``render_cell`` receives a struct of ``cohort``, the cohort attributes and the measures. Items are sorted
        by ``order``, where possible before they are expanded to full width.
        """
        if not self.columns.fit_one_row:
            cell = render_cell(
                F.struct("cohort", *self.columns.facts, *self.measures)
            ).alias("cell")
            sorted_cells = F.sort_array(F.collect_list(F.struct("col_no", cell)))
            items_df = (
                self.cells()
                .groupBy(*self._item_columns)
                .agg(sorted_cells["cell"].alias("cells"))
            )
            return items_df.orderBy(*order) if order else items_df
        cells = F.transform(
            "columns",
            lambda column: F.struct(
                *self._cell_fields(column, F.col("_cells")[column["cohort"]])
            ),
        )
        items_df = self.rows.orderBy(*order) if order else self.rows
        return self.columns.attach(items_df).select(
            *self._item_columns, F.transform(cells, render_cell).alias("cells")
        )

    @property
    def _item_columns(self) -> list[str]:
        return [
            name for name in self.rows.columns if name not in (*self.measures, "_cells")
        ]

    def _cell_fields(self, column: Column, cell: Column) -> list[Column]:
        facts = {name: column[name] for name in ("cohort", *self.columns.facts)}
        is_all = column["_is_all"]
        measures = {
            name: F.when(is_all, F.col(name)).otherwise(F.zeroifnull(cell[name]))
            for name in self.measures
        }
        return alias_columns(facts | measures)
