"""Detect changes between consecutive transfers of a trial."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.operators.ordering import previous_row, with_running_values
from cohortwatch.operators.skew import skew_aware_join
from cohortwatch.plans.transfers import parsing
from cohortwatch.sources.tables import REPORT_COLUMNS
from cohortwatch.sources.workspace import checkpoint


def find_changed_subjects(files: DataFrame, lines: DataFrame) -> DataFrame:
    """For each file, return the subjects whose records differ from those in the trial's previous file.

    Events have no id, so records are compared as multisets on all report columns: duplicates count,
    and an updated record appears as one removal and one addition.
    """
    lagged = with_running_values(
        files,
        ["received_at", "file_id"],
        ["trial_code"],
        previous=previous_row("file_id"),
    )
    file_pairs = lagged.where("previous IS NOT NULL")
    file_pairs = checkpoint(
        file_pairs.selectExpr(
            "trial_code", "file_id", "previous.file_id AS previous_file_id"
        )
    )
    diff_inputs = file_pairs.selectExpr(
        "file_id AS compared",
        "stack(2, file_id, true, previous_file_id, false) AS (file_id, is_now)",
    )
    layouts = parsing.file_layouts(files.join(diff_inputs, "file_id", "left_semi"))
    records = skew_aware_join(
        parsing.records(parsing.parse_lines(lines, layouts)),
        diff_inputs,
        "file_id",
        costly=True,
    )
    record_counts = records.groupBy(
        F.col("compared").alias("file_id"), *REPORT_COLUMNS
    ).agg(F.expr("count_if(is_now) AS now"), F.expr("count_if(NOT is_now) AS before"))
    subject_diffs = record_counts.groupBy("file_id", "subject_id").agg(
        F.expr("sum(greatest(now - before, 0)) AS n_added"),
        F.expr("sum(greatest(before - now, 0)) AS n_removed"),
        F.expr("sum(least(now, before)) AS n_kept"),
    )
    changed = skew_aware_join(
        subject_diffs.where("n_added + n_removed > 0"),
        file_pairs,
        "file_id",
        costly=True,
    )
    return changed.select(
        *file_pairs.columns, "subject_id", "n_added", "n_removed", "n_kept"
    )
