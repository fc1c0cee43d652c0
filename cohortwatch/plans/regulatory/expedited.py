"""Expedited regulatory reports triggered when serious reactions are entered or corrected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.cohorts import is_placebo
from cohortwatch.functions.flags import is_fatal, is_related, is_serious
from cohortwatch.operators.ordering import number_rows
from cohortwatch.operators.skew import skew_aware_join
from cohortwatch.plans.corrections.history import versions_with_content
from cohortwatch.plans.corrections.merging import CONTENT_COLUMNS
from cohortwatch.sources.store import Table
from cohortwatch.sources.workspace import checkpoint

CASE_REPORTS = Table("case_reports")

REPORTING_DEADLINE_DAYS = 15
FATAL_REPORTING_DEADLINE_DAYS = 7


def is_reportable() -> Column:
    """Return whether a record is a serious or fatal treatment-related event in a subject not known to be on placebo."""
    return (is_serious() | is_fatal()) & is_related() & ~is_placebo()


def case_reports(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per record version that requires a report, with its content and ``due_date``.

    ``report_kind`` is ``initial`` when a record becomes reportable, ``follow_up`` when it changes and stays reportable,
    and ``withdrawal`` when it is deleted or no longer reportable. A withdrawal carries the previous version's content,
    and a follow-up lists its ``changed_columns``. ``report_no`` is the sequence number within a record.
    """
    # Few records are ever reportable, so build version histories only for those.
    reportable_id_dfs = [
        table.where(is_reportable()).select("row_id") for table in (records, changes)
    ]
    reportable_ids = checkpoint(DataFrame.union(*reportable_id_dfs).distinct())
    tables = records.select("row_id", "entered_at", *CONTENT_COLUMNS), changes
    versions = versions_with_content(
        *(
            skew_aware_join(table, reportable_ids, "row_id", "left_semi")
            for table in tables
        ),
        reportable=is_reportable() & ~F.col("is_deleted"),
    )
    reportable = F.col("reportable")
    was_reportable = F.expr("before.reportable IS TRUE")
    report_kind = F.when(reportable & ~was_reportable, "initial").when(
        was_reportable & ~reportable, "withdrawal"
    )
    report_kind = report_kind.when(
        reportable & (F.col("changed_columns") != ""), "follow_up"
    )
    content_columns = (
        F.when(reportable, F.col(name)).otherwise(F.col("before")[name]).alias(name)
        for name in CONTENT_COLUMNS
    )
    deadline_days = F.when(
        ~was_reportable & is_fatal(), FATAL_REPORTING_DEADLINE_DAYS
    ).otherwise(REPORTING_DEADLINE_DAYS)
    reports = versions.where(report_kind.isNotNull()).select(
        *("row_id", "version_no", report_kind.alias("report_kind"), *content_columns),
        F.when(reportable & was_reportable, F.col("changed_columns")).alias(
            "changed_columns"
        ),
        F.date_add(F.to_date("valid_from"), deadline_days).alias("due_date"),
    )
    numbered = number_rows(checkpoint(reports), ["version_no"], ["row_id"], "report_no")
    return numbered.select("row_id", "report_no", *reports.columns[1:])
