"""Audit trail containing the full version history of each record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.operators.ordering import (
    next_row,
    previous_row,
    running_total,
    with_running_values,
)
from cohortwatch.plans.corrections.merging import CONTENT_COLUMNS, is_deletion
from cohortwatch.sources.store import Table
from cohortwatch.sources.tables import REPORT_COLUMNS
from cohortwatch.sources.workspace import checkpoint

HISTORY = Table("history")


def record_versions(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per version: the original record, if any, followed by its changes in ``change_id`` order.

    A version is valid from its ``valid_from`` until the next version's, even if that timestamp is earlier.
    ``changed_columns`` lists the report columns that differ from the previous version. It is null
    when there is nothing to compare: for a first version, a delete, or the version after a delete.
    """
    return versions_with_content(records, changes).select(
        "row_id",
        "version_no",
        "change_id",
        "valid_from",
        "valid_to",
        "is_deleted",
        "changed_columns",
    )


def versions_with_content(
    records: DataFrame, changes: DataFrame, **derived: Column
) -> DataFrame:
    """Return :func:`record_versions` with content and ``derived`` columns, and their previous values in ``before``."""
    originals = records.selectExpr(
        "row_id",
        "CAST(NULL AS BIGINT) AS change_id",
        "entered_at AS valid_from",
        "false AS is_deleted",
        *CONTENT_COLUMNS,
    )
    distinct_changes = changes.select(
        "row_id", "change_id", "changed_at", is_deletion(), *CONTENT_COLUMNS
    ).distinct()
    versions = with_running_values(
        originals.union(checkpoint(distinct_changes)).withColumns(derived),
        [F.asc_nulls_first("change_id")],
        ["row_id"],
        version_no=running_total(F.lit(1)),
        before=previous_row("is_deleted", *CONTENT_COLUMNS, *derived),
        after=next_row("valid_from"),
    )
    diff_exprs = ", ".join(
        f"IF({name} <=> before.{name}, NULL, '{name}')"
        for name in sorted(REPORT_COLUMNS)
    )
    return versions.selectExpr(
        "*",
        "after.valid_from AS valid_to",
        f"IF(NOT is_deleted AND NOT before.is_deleted, concat_ws(',', {diff_exprs}), NULL) AS changed_columns",
    ).drop("after")
