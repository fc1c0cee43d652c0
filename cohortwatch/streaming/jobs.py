"""Jobs that run each streaming query over the tables in a data directory until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.sources.store import get_output_store
from cohortwatch.sources.tables import read_table
from cohortwatch.streaming import bursts, counts, loading, monitoring
from cohortwatch.streaming.feeds import replay, replay_by_arrival

_SUBJECT_COHORT_COLUMNS = (
    "subject_id",
    "group_number",
    "group_label",
    "treatment_assignment",
)
_ENTRY_COLUMNS = ("row_id", "study_id", "entered_at")


def stream_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the safety overview as records arrive."""
    store = get_output_store(spark, output_dir, "live-overview")
    columns = [
        *_SUBJECT_COHORT_COLUMNS,
        "pt",
        "causality_coded",
        "aesi",
        "sae",
        "outcome",
        "discontinuation",
    ]
    counts.maintain_overview(
        replay(data_dir, "ae_records", store, columns), store
    ).catch_up()
    return store.read(counts.OVERVIEW)


def stream_common_terms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the counts for tables 2 and 3, returning terms reported by at least two subjects."""
    store = get_output_store(spark, output_dir, "live-terms")
    counts.maintain_term_counts(
        replay(data_dir, "ae_records", store, [*_SUBJECT_COHORT_COLUMNS, "pt"]), store
    ).catch_up()
    return counts.read_common_term_counts(store)


def stream_weekly_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each study's events by week of onset, updating a week whenever a late record arrives."""
    store = get_output_store(spark, output_dir, "live-weeks")
    records = replay(
        data_dir,
        "ae_records",
        store,
        ["study_id", "pt", "start_date", "sae", "entered_at"],
    )
    counts.maintain_weekly_events(records, store).catch_up()
    return store.read(counts.WEEKS)


def stream_serious_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise one alert for each serious or fatal event as it arrives, ignoring duplicate entries."""
    store = get_output_store(spark, output_dir, "alerts")
    records = replay(
        data_dir,
        "ae_records",
        store,
        ["study_id", "subject_id", "pt", "start_date", "sae", "outcome"],
    )
    monitoring.raise_alerts(
        records, read_table(spark, data_dir, "studies"), store
    ).catch_up()
    return store.read(monitoring.ALERTS)


def stream_stopping_rule(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Signal when a dose cohort has a second subject with a related severe or serious event."""
    store = get_output_store(spark, output_dir, "stopping-rule")
    columns = [
        *_ENTRY_COLUMNS,
        *_SUBJECT_COHORT_COLUMNS,
        "causality_coded",
        "sae",
        "severity_label",
    ]
    monitoring.monitor_stopping_rule(
        replay(data_dir, "ae_records", store, columns), store
    ).catch_up()
    return store.read(monitoring.SIGNALS)


def stream_serious_follow_up(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match serious events with their corrections, to show which had no follow-up within 15 days."""
    store = get_output_store(spark, output_dir, "follow-ups")
    records = replay(data_dir, "ae_records", store, [*_ENTRY_COLUMNS, "sae"])
    changes = replay(
        data_dir, "ae_changes", store, ["row_id", "change_id", "changed_at"]
    )
    monitoring.track_follow_ups(records, changes, store).catch_up()
    return monitoring.read_follow_ups(store)


def stream_csv_arrivals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw CSV records as they arrive, with a quarantine table and a per-file load log."""
    store = get_output_store(spark, output_dir, "live-transfers")
    files = read_table(spark, data_dir, "csv_files")
    loading.load_lines(replay(data_dir, "csv_lines", store), files, store).catch_up()
    return loading.summarize_load_log(files, store)


def stream_change_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each corrected record from a feed with late, out-of-order and duplicate changes."""
    store = get_output_store(spark, output_dir, "live-versions")
    loading.upsert_latest_versions(
        replay(data_dir, "ae_changes", store), store
    ).catch_up()
    return store.read(loading.VERSIONS)


def stream_correction_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each study's corrections into bursts as they arrive, routing late ones to a separate table."""
    store = get_output_store(spark, output_dir, "bursts")
    for changes in replay_by_arrival(data_dir, "ae_changes", store):
        bursts.track_bursts(changes, store).catch_up()
    return bursts.read_all_bursts(store)
