"""Test that merges and incremental refreshes give the same result regardless of how changes are batched."""

from cohortwatch.catalog import load_sql
from cohortwatch.plans.corrections import arrivals, merging, refreshing
from cohortwatch.sources.tables import read_tables
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.inventing import frame, make_records_df


def test_merge_is_order_independent_and_idempotent(spark, awkward_dir, store):
    records_df, changes_df = read_tables(spark, awkward_dir, "ae_records", "ae_changes")
    for batch_df in (
        changes_df.where("change_id >= 70"),
        changes_df.where("change_id < 70"),
        changes_df,
    ):
        merging.initialise_version_log(records_df, store)
        merging.merge_changes(batch_df, store)
    assert_matches_sql(
        merging.read_current_records(store), load_sql("ae_changes_merge"), awkward_dir
    )


def test_refresh_in_reverse_order_matches_full_rebuild(spark, awkward_dir, store):
    records_df, changes_df = read_tables(spark, awkward_dir, "ae_records", "ae_changes")
    batches = arrivals.split_by_arrival(changes_df, 3)
    batch_sizes = [batch_df.count() for batch_df in batches]
    assert min(batch_sizes) > 0 and sum(batch_sizes) == changes_df.count()
    refreshing.initialise_counts(records_df, store)
    for batch_df in reversed(batches):
        refreshing.refresh_counts(batch_df, store)
    assert_matches_sql(
        store.read(refreshing.COUNTS), load_sql("ae_report_refresh"), awkward_dir
    )


def test_moved_record_refreshes_only_source_and_target_studies(spark, store):
    records = [
        {"study_id": study_id, "subject_id": f"{study_id}{suffix}", "pt": "Rash"}
        for study_id in (1, 2, 3)
        for suffix in "ab"
    ]
    refreshing.initialise_counts(make_records_df(spark, records), store)
    study_update = {
        "change_id": 1,
        "change_kind": "update",
        "row_id": 1,
        **records[0],
        "study_id": 2,
        "group_number": 1,
    }
    for _ in range(2):
        refreshing.refresh_counts(frame(spark, "ae_changes", [study_update]), store)

    assert collect_sorted_rows(store.read(refreshing.COUNTS)) == [
        (2, "Rash", "1", 3, 3, 3, 3),
        (3, "Rash", "1", 2, 2, 2, 2),
    ]
    _, refresh_commit = store.commits()
    assert collect_sorted_rows(store.read(refreshing.STUDIES, [refresh_commit])) == [
        (1,),
        (2,),
    ]


def test_single_study_refresh_skips_unrelated_files(spark, store, configure, rows_read):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    records = [
        {"study_id": i // 2, "subject_id": str(i), "pt": "Rash"} for i in range(8000)
    ]
    refreshing.initialise_counts(make_records_df(spark, records), store)
    deletion = {"change_id": 1, "change_kind": "delete", "row_id": 1, "study_id": 0}
    rows_read()

    refreshing.refresh_counts(frame(spark, "ae_changes", [deletion]), store)

    # Expect to scan one of the 16 record location files and one of the 16 record files.
    assert 0 < sum(rows_read()) < 3 * len(records) / 16
    assert sorted(
        row.study_id for row in store.read(refreshing.COUNTS).collect()
    ) == list(range(1, 4000))


def test_merge_does_not_read_stored_rows(spark, store, rows_read):
    merging.initialise_version_log(make_records_df(spark, [{"pt": "Rash"}] * 3), store)
    assert merging.read_current_records(store).count() == 3
    rows_read()
    merging.merge_changes(
        frame(
            spark,
            "ae_changes",
            [{"change_id": 1, "change_kind": "delete", "row_id": 2}],
        ),
        store,
    )
    assert sum(rows_read()) == 0 and collect_sorted_rows(
        merging.read_current_records(store).select("row_id")
    ) == [(1,), (3,)]
