"""Apply a change feed of inserts, updates and deletes to a stored records table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.sources.store import Store, Table
from cohortwatch.sources.tables import REPORT_COLUMNS

# Append-only log of the original records and each batch's latest changes. Deletes are kept as tombstones so that
# an older, late-arriving change cannot restore a deleted record.
VERSION_LOG = Table("versions")

CONTENT_COLUMNS = ("study_id", *REPORT_COLUMNS)


def is_deletion() -> Column:
    return (F.col("change_kind") == "delete").alias("is_deleted")


def original_versions(records: DataFrame) -> DataFrame:
    """Return the original records with the same schema as :func:`get_latest_changes`."""
    return records.selectExpr(
        "row_id",
        "CAST(NULL AS BIGINT) AS change_id",
        "false AS is_deleted",
        *CONTENT_COLUMNS
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per record: ``row_id``, ``change_id``, ``is_deleted`` and the content columns.

    Uses an aggregation rather than a window, so it supports streaming DataFrames and records with
    many changes are partially aggregated before the shuffle.
    """
    return _get_latest_versions(changes.withColumn("is_deleted", is_deletion()))


def apply_corrections(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` and return the non-deleted records with their ``last_change_id`` (null if unchanged)."""
    return _resolve_current_records(
        original_versions(records), get_latest_changes(changes)
    )


def initialise_version_log(records: DataFrame, store: Store) -> None:
    """Initialise the version log from ``records`` if the store is empty."""
    if store.is_empty():
        store.replace({VERSION_LOG: original_versions(records)}, "records")


def merge_changes(changes: DataFrame, store: Store) -> None:
    """Append the latest version of each changed record without reading or rewriting stored rows.

    Merges are idempotent and order-independent, so a feed can be split into any number of batches or replayed.
    """
    store.add({VERSION_LOG: get_latest_changes(changes)}, "merge")


def read_current_records(store: Store) -> DataFrame:
    """Read the current records, equivalent to :func:`apply_corrections` over all merged changes."""
    initial_commit, *merge_commits = store.commits()
    originals = store.read(VERSION_LOG, [initial_commit])
    changes = (
        store.read(VERSION_LOG, merge_commits) if merge_commits else originals.limit(0)
    )
    return _resolve_current_records(
        originals, _get_latest_versions(changes) if len(merge_commits) > 1 else changes
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest = F.max_by(
        F.struct("change_id", "is_deleted", *CONTENT_COLUMNS), "change_id"
    )
    return (
        versions.groupBy("row_id")
        .agg(latest.alias("latest"))
        .select("row_id", "latest.*")
    )


def _resolve_current_records(
    originals: DataFrame, latest_changes: DataFrame
) -> DataFrame:
    versions = originals.join(latest_changes, "row_id", "left_anti").union(
        latest_changes.where("NOT is_deleted")
    )
    return versions.selectExpr(
        "row_id", *CONTENT_COLUMNS, "change_id AS last_change_id"
    )
