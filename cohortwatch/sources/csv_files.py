"""Read CSV files by path into a table of files and a table of raw records.

Spark's CSV reader assigns each file to a single task in multiline mode. This module reads files as
splittable text and reassembles multiline records afterwards, so a very large file can be read by
many tasks in parallel.
"""

from collections.abc import Sequence
from os import PathLike, fspath
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.functions.csv_text import (
    can_continue_quotes,
    count_separators,
    ends_inside_quotes,
)
from cohortwatch.operators.ordering import (
    BLOCK_COLUMN,
    POSITION_COLUMN,
    apply_window_across_blocks,
    next_row,
    number_rows,
    previous_row,
    running_max,
    running_total,
)
from cohortwatch.operators.skew import skew_aware_join, with_group_totals
from cohortwatch.sources.workspace import checkpoint, get_fs_and_path, stage

# By default, the trial code is the name of the transfer's parent directory.
FOLDER_NAME_PATTERN = r"([^/]+)/[^/]+$"

Paths = str | PathLike | Sequence[str | PathLike]


def read_csv_files(spark: SparkSession, paths: Paths) -> tuple[DataFrame, DataFrame]:
    """Read UTF-8 CSV from files, directories or glob patterns. Line endings may be LF or CRLF.

    Returns ``files(file_id, path, received_at, header_text)``, numbered in path order and timestamped
    by modification time, and ``lines(file_id, line_id, line_text)`` with one record per row.
    ``line_id`` is the line number at which the record starts in its file. Empty files are
    included, with an empty header.
    """
    paths = [paths] if isinstance(paths, (str, PathLike)) else paths
    source = spark.read.text([fspath(path) for path in paths], lineSep="\n")
    line = F.col("value")
    opens_quote = ends_inside_quotes(line)
    can_continue = can_continue_quotes(line)
    lines = source.select(
        line.alias("text"),
        _normalize_uri("_metadata.file_path").alias("path"),
        F.expr("convert_timezone('UTC', _metadata.file_modification_time)").alias(
            "received_at"
        ),
        F.col("_metadata.file_block_start").alias(BLOCK_COLUMN),
        F.monotonically_increasing_id().alias(POSITION_COLUMN),
        opens_quote.alias("opens"),
        can_continue.alias("continues"),
        F.when(can_continue, ends_inside_quotes(F.concat(F.lit('"'), line)))
        .otherwise(opens_quote)
        .alias("stays_open"),
    )
    lines = stage(lines)
    files = _with_empty_files(lines.select("path", "received_at").distinct(), source)
    files = number_rows(files, ["path"], name="file_id")
    has_open_quotes = not lines.where("opens").isEmpty()
    lines = skew_aware_join(
        lines.drop("received_at"), files.select("path", "file_id"), "path"
    ).drop("path")
    if has_open_quotes:
        records = _merge_multiline_records(_mark_record_boundaries(lines))
    else:
        records = stage(
            _as_records(
                apply_window_across_blocks(
                    lines, ["file_id"], line_id=running_total(F.lit(1))
                )
            )
        )
    headers = records.where("line_id = 1").selectExpr(
        "file_id", "line_text AS header_text"
    )
    return checkpoint(
        files.join(headers, "file_id", "left").fillna("", ["header_text"])
    ), records.where("line_id > 1")


def read_transfers(
    spark: SparkSession, paths: Paths, trial_pattern: str = FOLDER_NAME_PATTERN
) -> tuple[DataFrame, DataFrame]:
    """Read files with :func:`read_csv_files` to load or compare them as transfers, possibly across multiple calls.

    ``trial_code`` is the first capture group of ``trial_pattern`` in the file's path. ``file_id`` is a hash of
    the path and modification time, so it does not depend on which other files are read in the same call.
    """
    files, lines = read_csv_files(spark, paths)
    files = files.withColumn("stable_id", F.xxhash64("path", "received_at"))
    lines = skew_aware_join(lines, files.select("file_id", "stable_id"), "file_id")
    decoded_path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    files = files.withColumn(
        "trial_code", F.regexp_extract(decoded_path, trial_pattern, 1)
    )
    return tuple(
        df.withColumn("file_id", F.col("stable_id")).drop("stable_id")
        for df in (files, lines)
    )


def _normalize_uri(uri_col: str) -> Column:
    return F.regexp_replace(uri_col, r"^(\w+):///", "$1:/")


def _with_empty_files(files: DataFrame, source: DataFrame) -> DataFrame:
    """Add zero-byte files from Spark's input file listing, since readers produce no rows for them."""
    spark = source.sparkSession
    files = checkpoint(files)
    # Avoid fetching the file names from the JVM unless a file is missing.
    if files.count() == len(source._jdf.inputFiles()):
        return files
    input_files = spark.createDataFrame(zip(source.inputFiles()), "uri string").select(
        _normalize_uri("uri").alias("path")
    )
    empty_file_rows = []
    for (uri,) in input_files.join(files, "path", "left_anti").toLocalIterator():
        fs, hadoop_path = get_fs_and_path(spark, unquote(uri))
        empty_file_rows.append(
            (uri, fs.getFileStatus(hadoop_path).getModificationTime())
        )
    empty_files = spark.createDataFrame(empty_file_rows, "path string, changed bigint")
    return files.union(
        empty_files.selectExpr(
            "path", "convert_timezone('UTC', timestamp_millis(changed))"
        )
    )


def _mark_record_boundaries(lines: DataFrame) -> DataFrame:
    """Assign line and record numbers within each file, and flag lines that start or end inside quotes.

    ``opens`` and ``stays_open`` give the quote state at the end of a line that starts outside or inside
    quotes, respectively. If they agree, the line resets the state regardless of earlier lines; otherwise
    it preserves or toggles it. The state after a line is therefore that of the last reset, inverted once
    per toggle since. A line that cannot continue a quoted field always starts a new record.
    """
    by = ["file_id"]
    toggle_flag = F.expr("CAST(opens AND NOT stays_open AS INT)")
    window_exprs = {
        "line_id": running_total(F.lit(1)),
        "flips": running_total(toggle_flag),
        "after": next_row("continues"),
    }
    state_reset = F.expr(
        "IF(opens = stays_open, struct(line_id, CAST(opens AS INT) - flips AS offset), NULL)"
    )
    lines = apply_window_across_blocks(
        apply_window_across_blocks(lines, by, **window_exprs),
        by,
        fixed=running_max(state_reset),
    )
    lines = lines.withColumn(
        "ends_open", F.expr("pmod(flips + coalesce(fixed.offset, 0), 2) = 1")
    )
    lines = lines.withColumn("goes_on", F.expr("ends_open AND after.continues IS TRUE"))
    ends_record = F.expr("CAST(NOT goes_on AS INT)")
    lines = apply_window_across_blocks(
        lines, by, closed=running_total(ends_record), before=previous_row("goes_on")
    )
    starts_open = F.expr("before.goes_on IS TRUE").alias("starts_open")
    record_no = (F.col("closed") - ends_record).alias("record_no")
    return stage(
        lines.select("file_id", "line_id", "text", starts_open, "ends_open", record_no)
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each record if its quotes close and its field count matches the header.

    Otherwise the opening quote is treated as a stray and the lines stay separate, so it invalidates
    only one line. The check uses counts and runs before any text is collected.
    """
    record_key = ["file_id", "record_no"]
    is_multiline = F.col("starts_open") | F.col("ends_open")
    n_separators = F.sum(
        count_separators(
            F.concat(F.when(F.col("starts_open"), '"').otherwise(""), "text")
        )
    )
    header_counts = checkpoint(
        lines.where("record_no = 0")
        .groupBy("file_id")
        .agg(n_separators.alias("expected"))
    )
    fragments = with_group_totals(
        lines.where(is_multiline),
        record_key,
        closes=F.expr("bool_or(NOT ends_open)"),
        found=n_separators,
    )
    fragments = skew_aware_join(fragments, header_counts, "file_id").withColumn(
        "is_whole", F.expr("closes AND found = expected")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_id", "text")))["text"]
    merged = fragments.where("is_whole").groupBy(*record_key)
    merged = merged.agg(
        F.min("line_id").alias("line_id"),
        F.array_join(sorted_lines, "\n").alias("text"),
    )
    resolved = checkpoint(
        _as_records(merged).union(_as_records(fragments.where("NOT is_whole")))
    )
    return _as_records(lines.where(~is_multiline)).union(resolved)


def _as_records(lines: DataFrame) -> DataFrame:
    return lines.select(
        "file_id", "line_id", F.regexp_replace("text", r"\r\z", "").alias("line_text")
    )
