"""Correction jobs for the ``ae_records`` and ``ae_changes`` tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.plans.corrections import arrivals, history, merging, refreshing
from cohortwatch.sources.store import get_output_store
from cohortwatch.sources.tables import read_tables


def ae_changes_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed of inserts, updates and deletes into the stored records table."""
    records, changes = read_tables(spark, data_dir, "ae_records", "ae_changes")
    store = get_output_store(spark, output_dir, "merged-records")
    merging.initialise_version_log(records, store)
    merging.merge_changes(changes, store)
    return merging.read_current_records(store)


def ae_report_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_batches: int = 2
) -> DataFrame:
    """Write per-study counts for tables 2 and 3, then refresh them incrementally for each batch of corrections."""
    records, changes = read_tables(spark, data_dir, "ae_records", "ae_changes")
    store = get_output_store(spark, output_dir, "study-counts")
    refreshing.initialise_counts(records, store)
    for batch in arrivals.split_by_arrival(changes, n_batches):
        refreshing.refresh_counts(batch, store)
    return store.read(refreshing.COUNTS)


def record_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the audit trail: every record version with its validity period and changed columns."""
    versions = history.record_versions(
        *read_tables(spark, data_dir, "ae_records", "ae_changes")
    )
    store = get_output_store(spark, output_dir, "history")
    store.replace({history.HISTORY: versions})
    return store.read(history.HISTORY)
