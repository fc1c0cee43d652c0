"""Render each study's four tables as one printable document, with wrapped terms and page numbers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch import limits
from cohortwatch.functions.expressions import alias_columns
from cohortwatch.operators.ordering import number_rows
from cohortwatch.operators.pagination import paginate
from cohortwatch.operators.skew import (
    skew_aware_join,
    split_skewed_groups,
    with_group_totals,
)
from cohortwatch.plans.populations import filter_coded_events, filter_cohort_members
from cohortwatch.plans.report import listing
from cohortwatch.plans.report.summaries import SummaryTables
from cohortwatch.session import run_concurrently
from cohortwatch.sources.store import Table
from cohortwatch.sources.workspace import checkpoint, stage

# A study's document consists of its partition's files in name order. Only long documents span multiple files.
DOCUMENTS = Table(
    "documents", format="text", partition_by="study_id", is_documents=True
)

PAGE_LINES = 40
TERM_WIDTH = 24

_TITLES = ("Safety overview", "Subjects by term", "Events by term", "Listing of events")
_TABLE_KEYS = ["study_id", "table_no"]
_ROW_COLUMNS = [
    *_TABLE_KEYS,
    "row_no",
    "before",
    "term_lines",
    "after",
    "n_lines",
    "lines_needed",
]
_COLUMN_SEPARATOR = "  "

# Index of the term among the listing's fields. In the other tables it is the first field.
_LISTING_TERM_INDEX = list(listing.HEADINGS).index("pt")

# Control characters would break the layout, so each is replaced with its Unicode Control Pictures symbol.
_CONTROL_CHARS = "".join(map(chr, range(0x20)))
_CONTROL_PICTURES = "".join(map(chr, range(0x2400, 0x2420)))


def wrap_text(text: Column, width: int = TERM_WIDTH) -> Column:
    """Split ``text`` losslessly into lines of at most ``width`` code points, breaking after the last space if any."""
    lines = F.regexp_extract_all(
        text,
        F.lit(f"(?s)(?=.{{{width + 1}}})(?:.{{0,{width - 1}}} |.{{{width}}})|.+"),
        0,
    )
    return F.when(F.length(text) <= width, F.array(text)).otherwise(lines)


@dataclass(frozen=True)
class Documents:
    """Paginated study reports: ``rows`` with their ``first_line``, and ``tables`` with headings, widths and page counts.

    The fields ``before`` and ``after`` a row's term are padded and concatenated early, because two strings are
    cheaper to shuffle than many.
    """

    rows: DataFrame
    tables: DataFrame
    page_lines: int

    @classmethod
    def of(
        cls,
        records: DataFrame,
        page_lines: int = PAGE_LINES,
        term_width: int = TERM_WIDTH,
    ) -> "Documents":
        """Paginate every study's report at ``page_lines`` lines per page, excluding headings.

        Each table starts on a new page. A row, or a subject's block in the listing, is split only if it exceeds a page.
        """
        (summary_rows, summary_layouts), (listing_rows, listing_layouts) = (
            run_concurrently(
                records.sparkSession,
                lambda: _build_summary_tables(records, term_width),
                lambda: _build_listings(records, term_width),
            )
        )
        rows = stage(
            paginate(summary_rows.union(listing_rows), _TABLE_KEYS, page_lines)
        )
        return cls(
            rows,
            _with_pages(summary_layouts.unionByName(listing_layouts), rows, page_lines),
            page_lines,
        )

    def index(self) -> DataFrame:
        """Return the 1-based page and line on which each row starts, and its document's ``n_pages``."""
        return skew_aware_join(
            self.rows,
            self.tables.select(*_TABLE_KEYS, "pages_before", "n_pages"),
            _TABLE_KEYS,
        ).selectExpr(
            *(*_TABLE_KEYS, "row_no", "term_lines"),
            f"pages_before + first_line div {self.page_lines} + 1 AS page_no",
            f"int(first_line % {self.page_lines}) + 1 AS line_no",
            "n_pages",
        )

    def text(self) -> DataFrame:
        """Render the lines of all ``DOCUMENTS`` in order. Every page but the first begins with a form feed."""
        term_index = F.when(
            F.col("table_no") == listing.TABLE_NO, _LISTING_TERM_INDEX
        ).otherwise(0)
        layouts = self.tables.select(
            *_TABLE_KEYS, "pages_before", F.get("widths", term_index).alias("width")
        )
        rows = skew_aware_join(self.rows, layouts, _TABLE_KEYS).selectExpr(
            "*", "posexplode(term_lines) AS (at, term_line)"
        )
        before, after = (
            F.expr(f"IF(at = 0, {side}, space(length({side})))")
            for side in ("before", "after")
        )
        line_text = F.concat(
            before, _pad_field(F.col("term_line"), F.col("width")), after
        )
        page_no = F.expr(f"pages_before + (first_line + at) div {self.page_lines} + 1")
        body = rows.select("study_id", page_no, F.expr("first_line + at"), line_text)

        pages = self.tables.selectExpr(
            "*",
            "explode(sequence(pages_before + 1, pages_before + own_pages)) AS page_no",
        )
        title = F.format_string(
            "%sStudy %d    Table %d: %s    Page %d of %d",
            F.when(F.col("page_no") > 1, "\f").otherwise(""),
            *(
                "study_id",
                "table_no",
                F.element_at(F.lit(list(_TITLES)), F.col("table_no")),
                "page_no",
                "n_pages",
            ),
        )
        page_headers = pages.select(
            "study_id", "page_no", F.posexplode(F.array(title, "heading", "rule"))
        )
        lines = page_headers.selectExpr(
            "study_id", "page_no", "pos - 3L AS line", "col AS value"
        ).union(body)
        # Leave the title line unescaped to preserve its form feed.
        value = F.when(F.col("line") == -3, F.col("value")).otherwise(
            _escape_control_chars(F.col("value"))
        )
        return lines.orderBy("study_id", "page_no", "line").select(
            "study_id", value.alias("value")
        )


def _build_summary_tables(
    records: DataFrame, term_width: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of each study's tables 1 to 3, and the ``headings`` and ``widths`` of those tables."""
    formatted_rows = SummaryTables(records, by=["study_id"]).rows()
    formatted_rows = stage(
        formatted_rows.withColumn(
            "term_lines", wrap_text(F.get("fields", 0), term_width)
        )
    )
    cells = formatted_rows.select(
        *_TABLE_KEYS,
        "row_no",
        _max_line_length(F.col("term_lines")).alias("longest"),
        F.posexplode("fields"),
    )
    width = F.zeroifnull(
        F.expr("max(IF(pos = 0 AND row_no > 0, longest, length(col)))")
    )
    column_widths = (
        cells.groupBy(*_TABLE_KEYS, "pos")
        .agg(width.alias("width"))
        .groupBy(*_TABLE_KEYS)
    )
    column_widths = checkpoint(
        column_widths.agg(
            F.sort_array(F.collect_list(F.struct("pos", "width")))["width"].alias(
                "widths"
            )
        )
    )

    after = F.concat(
        F.lit(_COLUMN_SEPARATOR),
        _align_fields(
            *(F.slice(name, 2, F.size(name)) for name in ("fields", "widths"))
        ),
    )
    rows = skew_aware_join(
        formatted_rows.where("row_no > 0"), column_widths, _TABLE_KEYS
    ).withColumns({"before": F.lit(""), "after": after})
    rows = rows.withColumns(
        dict.fromkeys(["n_lines", "lines_needed"], F.size("term_lines"))
    )
    return rows.select(*_ROW_COLUMNS), column_widths.join(
        formatted_rows.where("row_no = 0").selectExpr(*_TABLE_KEYS, "fields headings"),
        _TABLE_KEYS,
    )


def _build_listings(records: DataFrame, term_width: int) -> tuple[DataFrame, DataFrame]:
    """Return the rows of each study's listing, and its ``headings`` and ``widths``."""
    cohort_records = filter_cohort_members(records)
    headings = list(listing.HEADINGS.values())
    fields = [
        F.col("label" if name == "group_label" else name).cast("string")
        for name in listing.HEADINGS
    ]
    term_lines = wrap_text(fields[_LISTING_TERM_INDEX], term_width)
    lengths = [
        _max_line_length(term_lines) if i == _LISTING_TERM_INDEX else F.length(field)
        for i, field in enumerate(fields)
    ]
    max_lengths = (F.max(F.when(F.isnotnull("pt"), length)) for length in lengths)
    widths = F.array(
        *(
            F.greatest(length, F.lit(len(heading)))
            for length, heading in zip(max_lengths, headings)
        )
    )
    studies = cohort_records.groupBy("study_id").agg(
        F.bool_or("pooled").alias("keys_are_text"), widths.alias("widths")
    )
    studies = checkpoint(studies)

    sort_keys = ["group_number", "cohort", "randomisation_id", "start_date", "row_id"]
    display_fields = {f"field_{i}": field for i, field in enumerate(fields)}
    rows = filter_coded_events(cohort_records).select(
        "study_id",
        *sort_keys,
        term_lines.alias("term_lines"),
        *alias_columns(display_fields),
    )
    padded = [
        _pad_field(F.col(name), F.col("widths")[i])
        for i, name in enumerate(display_fields)
    ]
    derived_columns = {
        "group_number": F.when(~F.col("keys_are_text"), F.col("group_number")),
        "before": F.concat_ws(
            _COLUMN_SEPARATOR, *padded[:_LISTING_TERM_INDEX], F.lit("")
        ),
        "after": F.concat_ws(
            _COLUMN_SEPARATOR, F.lit(""), *padded[_LISTING_TERM_INDEX + 1 :]
        ),
        "n_lines": F.size("term_lines"),
    }
    rows = _number_rows_in_blocks(
        skew_aware_join(rows, studies, "study_id")
        .withColumns(derived_columns)
        .drop("widths", *display_fields),
        sort_keys,
    )
    table_metadata = {"table_no": F.lit(listing.TABLE_NO), "headings": F.lit(headings)}
    return rows, studies.select("study_id", "widths", *alias_columns(table_metadata))


def _number_rows_in_blocks(rows: DataFrame, sort_keys: list[str]) -> DataFrame:
    """Number each study's events by ``sort_keys``, the first three of which define a block.

    A block's first row reserves lines for the whole block. A non-skewed study needs a single sort; a study with
    too many events for one task is never shuffled into a single partition.
    """
    order = [F.asc_nulls_last(name) for name in sort_keys]
    block_aggs = {"opening": F.min("row_no"), "block_lines": F.sum("n_lines")}
    block_window = (
        Window.partitionBy("study_id")
        .orderBy(*order[:3])
        .rangeBetween(Window.currentRow, Window.currentRow)
    )
    non_skewed, skewed = split_skewed_groups(rows, ["study_id"])
    rows = number_rows(
        non_skewed,
        order,
        ["study_id"],
        largest_group=limits.MAX_GROUP_ROWS.of(rows.sparkSession),
    )
    rows = rows.withColumns(
        {name: agg.over(block_window) for name, agg in block_aggs.items()}
    )
    if skewed is not None:
        skewed = number_rows(stage(skewed), order, ["study_id"])
        rows = rows.unionByName(
            with_group_totals(skewed, ["study_id", *sort_keys[:3]], **block_aggs)
        )
    lines_needed = F.expr("IF(row_no = opening, block_lines, n_lines)")
    return stage(
        rows.withColumns(
            {"table_no": F.lit(listing.TABLE_NO), "lines_needed": lines_needed}
        ).select(*_ROW_COLUMNS)
    )


def _with_pages(tables: DataFrame, rows: DataFrame, page_lines: int) -> DataFrame:
    """Return the non-empty ``tables`` with page counts and offsets, and the page header's ``heading`` and ``rule``."""
    page_counts = rows.groupBy(*_TABLE_KEYS).agg(
        F.expr(f"max(first_line + n_lines - 1) div {page_lines} + 1 AS own_pages")
    )
    study_window = Window.partitionBy("study_id")
    pages_before = F.sum("own_pages").over(study_window.orderBy("table_no")) - F.col(
        "own_pages"
    )
    page_counts = page_counts.withColumns(
        {"pages_before": pages_before, "n_pages": F.sum("own_pages").over(study_window)}
    )
    dashes = F.transform("widths", lambda width: F.repeat(F.lit("-"), width))
    header_columns = {
        "heading": _align_fields(F.col("headings"), F.col("widths")),
        "rule": F.array_join(dashes, _COLUMN_SEPARATOR),
    }
    return checkpoint(
        page_counts.join(tables, _TABLE_KEYS)
        .withColumns(header_columns)
        .drop("headings")
    )


def _max_line_length(lines: Column) -> Column:
    return F.array_max(F.transform(lines, lambda line: F.length(line)))


def _pad_field(field: Column, width: Column) -> Column:
    return F.rpad(F.coalesce(field, F.lit("")), width, " ")


def _align_fields(fields: Column, widths: Column) -> Column:
    return F.array_join(F.zip_with(fields, widths, _pad_field), _COLUMN_SEPARATOR)


def _escape_control_chars(line: Column) -> Column:
    """Replace control characters with symbols. ``translate`` is slow, so it runs only on the few lines that need it."""
    return F.when(line.rlike(r"\A[^\x00-\x1F]*+\z"), line).otherwise(
        F.translate(line, _CONTROL_CHARS, _CONTROL_PICTURES)
    )
