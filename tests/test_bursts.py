"""Test correction burst closing, state retention and failure recovery, using synthetic changes."""

import itertools
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortwatch.catalog import JOBS, load_sql
from cohortwatch.sources.store import Store
from cohortwatch.streaming import bursts
from cohortwatch.streaming.feeds import read_feed
from cohortwatch.streaming.sinks import read_state
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.inventing import MIDNIGHT, arrow_table, write_tables

MICROSECOND_IN_HOURS = 1 / 3_600_000_000


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


def hour(offset_hours: float):
    return MIDNIGHT + timedelta(hours=offset_hours)


def make_change(
    change_id: int, event_hour: float, delay_hours: float = 0, **overrides
) -> dict:
    timestamps = {
        "changed_at": hour(event_hour),
        "received_at": hour(event_hour + delay_hours),
    }
    return {
        "change_id": change_id,
        "change_kind": "update",
        "row_id": 1,
        "study_id": 1,
        **timestamps,
        **overrides,
    }


def test_closes_bursts_evicts_state_and_excludes_late_changes(
    spark, tmp_path, store, configure
):
    configure({"spark.sql.session.timeZone": "America/St_Johns"})
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def ingest_batch(*changes: dict) -> None:
        pq.write_table(
            arrow_table("ae_changes", changes),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        bursts.track_bursts(
            read_feed(spark, str(input_dir), "ae_changes"), store
        ).catch_up()

    initial_changes = [
        make_change(1, 0),
        make_change(2, 48, change_kind="delete"),
        make_change(3, 72 + MICROSECOND_IN_HOURS),
        make_change(4, 60, -MICROSECOND_IN_HOURS),
    ]
    ingest_batch(*initial_changes, *initial_changes, make_change(5, 191, study_id=2))
    assert (
        store.read(bursts.CLOSED_BURSTS).isEmpty()
        and bursts.read_open_bursts(store).count() == 4
    )

    # Change 6 arrives just in time to merge two bursts; change 7 would merge two more, but just misses the cutoff.
    ingest_batch(
        make_change(6, 24, 168 - MICROSECOND_IN_HOURS),
        make_change(7, 60, 168),
        make_change(8, 1000),
        *initial_changes,
    )
    expected_closed = [
        (1, hour(0), hour(48), 3, 1),
        (1, *[hour(72 + MICROSECOND_IN_HOURS)] * 2, 1, 0),
        (2, hour(191), hour(191), 1, 0),
    ]
    assert collect_sorted_rows(store.read(bursts.CLOSED_BURSTS)) == expected_closed
    assert collect_sorted_rows(read_state(store, "dedupe").select("key.change_id")) == [
        (8,)
    ]

    ingest_batch(*initial_changes, make_change(7, 60, 168), make_change(8, 1000))
    assert collect_sorted_rows(store.read(bursts.CLOSED_BURSTS)) == expected_closed
    assert collect_sorted_rows(bursts.read_open_bursts(store)) == [
        (1, hour(1000), hour(1000), 1, 0)
    ]
    assert collect_sorted_rows(
        store.read(bursts.EXCLUDED_CHANGES).select("change_id")
    ) == [(4,), (7,)]


def test_recovers_from_partial_batch_write_without_data_loss(
    spark, tmp_path, store, monkeypatch
):
    data_dir = write_tables(
        tmp_path, {"ae_changes": [make_change(i, 1000 * i) for i in range(27)]}
    )
    original_write = Store._write
    batch_counter = itertools.count()

    def write_with_partial_failure(self, folder, table, rows):
        if table.name == "ae_changes" and next(batch_counter) == 1:
            original_write(
                self,
                folder,
                table,
                rows.orderBy("received_at", ascending=False).limit(1),
            )
            raise InterruptedError("made-up stop")
        original_write(self, folder, table, rows)

    monkeypatch.setattr(Store, "_write", write_with_partial_failure)
    with pytest.raises(InterruptedError):
        JOBS["stream_correction_bursts"](spark, data_dir, store.path)
    assert (
        JOBS["stream_correction_bursts"](spark, data_dir, store.path)
        .where("n_changes = 1")
        .count()
        == 27
    )


def test_processes_exactly_once_despite_failures_before_and_after_commit(
    spark, awkward_dir, awkward_tables, store, monkeypatch
):
    original_add = Store.add
    failure_points = [("batch1", "after"), ("batch2", "before")]

    def fail_if_scheduled(point: tuple[str, str]) -> None:
        if point in failure_points:
            failure_points.remove(point)
            raise InterruptedError("made-up stop")

    def add_with_failures(self, tables, label):
        fail_if_scheduled((label, "before"))
        original_add(self, tables, label)
        fail_if_scheduled((label, "after"))

    monkeypatch.setattr(Store, "add", add_with_failures)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="made-up stop"):
            JOBS["stream_correction_bursts"](spark, awkward_dir, store.path)
    result_df = JOBS["stream_correction_bursts"](spark, awkward_dir, store.path)

    assert_matches_sql(
        result_df, load_sql("stream_correction_bursts"), awkward_dir, at_least=1
    )
    n_changes = len({change["change_id"] for change in awkward_tables["ae_changes"]})
    assert (
        sum(burst.n_changes for burst in result_df.collect())
        + store.read(bursts.EXCLUDED_CHANGES).count()
        == n_changes
    )
