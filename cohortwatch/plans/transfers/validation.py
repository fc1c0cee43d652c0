"""Accept or reject each file. Files are validated independently, so an invalid one never blocks the others."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.operators.skew import skew_aware_join
from cohortwatch.plans.populations import pool_placebo
from cohortwatch.plans.report.labels import find_label_faults, label_uses
from cohortwatch.plans.transfers import parsing
from cohortwatch.sources.store import Table
from cohortwatch.sources.workspace import checkpoint

REJECTIONS = Table("refusals")


@dataclass(frozen=True)
class ValidationResult:
    """The result of :func:`validate`.

    ``parsed`` holds all lines, and ``tallies`` holds line counts by file, status, cohort and label.
    ``refusals`` has one row per validation error (``fault``) in a file, with a ``message`` that names
    the missing columns or the cohort.
    """

    layouts: DataFrame
    parsed: DataFrame
    tallies: DataFrame
    refusals: DataFrame

    def accepted(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose ``file_id`` was not rejected."""
        return skew_aware_join(
            df, self.refusals.select("file_id").distinct(), "file_id", "left_anti"
        )

    def verdicts(self) -> DataFrame:
        """Return one row per file, with its ``accepted`` flag and its line and error counts."""
        line_counts = self.tallies.groupBy("file_id").agg(
            F.sum(F.when(parsing.is_record(), F.col("n_records"))).alias("n_records"),
            F.sum(F.when(parsing.is_malformed(), F.col("n_records"))).alias(
                "n_malformed"
            ),
        )
        error_counts = self.refusals.groupBy("file_id").agg(
            F.expr("sum(IF(fault = 'unusable', n_records, 0)) AS n_unusable"),
            F.expr("count_if(fault = 'key_conflict') AS key_conflicts"),
            F.expr("count_if(fault = 'label_conflict') AS label_conflicts"),
        )
        file_stats = self.layouts.join(line_counts, "file_id", "left").join(
            error_counts, "file_id", "left"
        )
        return file_stats.selectExpr(
            "file_id",
            "n_records",
            "n_malformed",
            "array_join(missing_columns, ',') AS missing_columns",
            "n_unusable",
            "key_conflicts",
            "label_conflicts",
            "key_conflicts IS NULL AS accepted",
        ).fillna(0)


def validate(
    files: DataFrame, lines: DataFrame, keep: bool = False
) -> ValidationResult:
    """Reject files that are missing a report column, or whose cohort keys and labels are not one-to-one.

    Files are not rejected for having malformed lines or no records. Set ``keep`` to materialize the
    parsed lines if they will be read afterwards.
    """
    layouts = parsing.file_layouts(files)
    parsed = parsing.parse_lines(lines, layouts, keep)
    counts = checkpoint(label_uses(pool_placebo(parsed), ["file_id", "status"]))
    return ValidationResult(
        layouts,
        parsed,
        counts,
        find_rejections(layouts, counts.where(parsing.is_record())),
    )


def find_rejections(layouts: DataFrame, label_counts: DataFrame) -> DataFrame:
    """Return one row per validation error, given the file layouts and the :func:`label_uses` of their records."""
    schema_errors = layouts.where("size(missing_columns) > 0").selectExpr(
        "file_id",
        "'missing_columns' AS fault",
        "concat('missing required columns: ', array_join(missing_columns, ', ')) AS message",
    )
    label_errors = find_label_faults(label_counts, ["file_id"], ignore_case=True)
    return checkpoint(label_errors.unionByName(schema_errors, allowMissingColumns=True))
