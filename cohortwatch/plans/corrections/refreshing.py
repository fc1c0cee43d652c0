"""Per-study counts for tables 2 and 3, refreshed incrementally by recomputing only the changed studies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.cohorts import cohort_key
from cohortwatch.operators.skew import broadcast_if_small, skew_aware_join
from cohortwatch.plans.corrections.merging import get_latest_changes, original_versions
from cohortwatch.plans.report.counts import (
    compute_report_counts,
    filter_multi_subject_terms,
)
from cohortwatch.sources.store import Store, Table, with_pushdown_filter
from cohortwatch.sources.workspace import checkpoint, stage

STUDIES = Table("studies", key=("study_id",))
COUNTS = Table("counts", key=("study_id",), listed_in=STUDIES)

# RECORDS holds the count inputs, sorted by study. RECORD_INDEX holds each record's study and version, sorted by row_id.
RECORDS = Table("records", key=("study_id", "row_id"), sorted_by=("study_id", "row_id"))
RECORD_INDEX = Table("places", key=("row_id",), sorted_by=("row_id",))

_INDEX_COLUMNS = ("row_id", "study_id", "change_id")


def study_counts(records: DataFrame) -> DataFrame:
    """Count subjects and events by study, common term and cohort, with the cohort totals as denominators."""
    study_keys = ["study_id"]
    cohort_keys = ["study_id", "cohort"]
    active_records = records.where("NOT is_deleted AND cohort IS NOT NULL").withColumn(
        "label", F.lit("")
    )
    report_counts = stage(
        compute_report_counts(active_records, study_keys, flags=(), with_terms=True),
        "kind",
    )
    cohort_totals = report_counts.where("kind = 'cohort'").selectExpr(
        *cohort_keys, "n_subjects cohort_subjects", "n_events cohort_events"
    )
    term_counts = filter_multi_subject_terms(
        report_counts.where("kind = 'term' AND pt IS NOT NULL"), study_keys
    )
    joined = skew_aware_join(term_counts, cohort_totals, cohort_keys, costly=True)
    return joined.select(
        "study_id",
        "pt",
        "cohort",
        "n_subjects",
        "n_events",
        "cohort_subjects",
        "cohort_events",
    )


def initialise_counts(records: DataFrame, store: Store) -> None:
    """Initialise the store with the counts of ``records``. Do nothing if it is already initialised."""
    if store.is_empty():
        versions = original_versions(records)
        count_inputs = _select_count_inputs(versions)
        studies = versions.select("study_id").distinct()
        tables = {
            RECORD_INDEX: versions.select(*_INDEX_COLUMNS),
            RECORDS: count_inputs,
            STUDIES: studies,
            COUNTS: study_counts(count_inputs),
        }
        store.replace(tables, "counts")


def refresh_counts(changes: DataFrame, store: Store) -> None:
    """Apply a batch of changes and recompute the counts of the affected studies in a single commit.

    Pushdown filters limit the scans to the changed records and their studies. A record that moves
    between studies affects both. Already applied or superseded changes are ignored, so the refresh is
    idempotent and a batch can be retried after an interruption.
    """
    effective_changes = checkpoint(
        _select_count_inputs(
            _effective_changes(changes, store), "change_id", "old_study_id"
        )
    )
    if effective_changes.isEmpty():
        return
    moved_records = effective_changes.where("old_study_id <> study_id")
    tombstones = moved_records.withColumns(
        {"study_id": F.col("old_study_id"), "is_deleted": F.lit(True)}
    )
    changed_records = effective_changes.union(tombstones).drop(
        "change_id", "old_study_id"
    )
    affected_studies = checkpoint(changed_records.select("study_id").distinct())
    existing_records = skew_aware_join(
        with_pushdown_filter(store.read(RECORDS), affected_studies, "study_id"),
        affected_studies,
        "study_id",
        "left_semi",
        costly=True,
    )
    existing_records = existing_records.join(
        broadcast_if_small(effective_changes.select("row_id")), "row_id", "left_anti"
    )
    counts = study_counts(existing_records.unionByName(changed_records))
    store.add(
        {
            RECORD_INDEX: effective_changes.select(*_INDEX_COLUMNS),
            RECORDS: changed_records,
            STUDIES: affected_studies,
            COUNTS: counts,
        },
        "refresh",
    )


def _effective_changes(changes: DataFrame, store: Store) -> DataFrame:
    """Return each record's latest change, with its ``old_study_id``, if it is newer than the stored version."""
    latest_changes = checkpoint(get_latest_changes(changes))
    record_index = with_pushdown_filter(
        store.read(RECORD_INDEX), latest_changes, "row_id"
    )
    stored_versions = record_index.join(
        broadcast_if_small(latest_changes.select("row_id")), "row_id", "left_semi"
    )
    stored_versions = stored_versions.selectExpr(
        "row_id", "change_id AS old_change_id", "study_id AS old_study_id"
    )
    return latest_changes.join(stored_versions, "row_id", "left").where(
        "old_change_id IS NULL OR change_id > old_change_id"
    )


def _select_count_inputs(versions: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the columns the counts depend on, so that only a small part of each record is stored."""
    cohort = cohort_key().alias("cohort")
    return versions.select(
        "row_id", "is_deleted", "study_id", "subject_id", cohort, "pt", *extra_columns
    )
