"""Tests that streaming results are independent of arrival order and batching, with exactly-once output across restarts."""

import random
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortwatch.catalog import JOBS, load_sql
from cohortwatch.sources.store import Store
from cohortwatch.streaming import counts, monitoring
from cohortwatch.streaming.feeds import read_feed
from cohortwatch.streaming.sinks import StoredStream
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.inventing import FIELDS, MIDNIGHT, arrow_table, frame

# The correction bursts job runs extra micro-batches as its watermark advances, so it is tested separately.
STREAMING_JOBS = [
    name
    for name in JOBS
    if name.startswith("stream_") and name != "stream_correction_bursts"
]


@pytest.fixture(scope="module")
def shuffled_dir(tmp_path_factory, awkward_tables) -> str:
    """Return a folder with each edge-case table randomly split across three Parquet files."""
    folder = tmp_path_factory.mktemp("shuffled")
    for name in FIELDS:
        rows = random.Random(5).sample(awkward_tables[name], len(awkward_tables[name]))
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                arrow_table(name, rows[part::3]),
                folder / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(folder)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_recovers_from_failure_before_or_after_commit(
    spark, shuffled_dir, store, monkeypatch, name
):
    original_add = Store.add
    pending_failures = [("batch1", "after"), ("batch2", "before")]

    def fail_if_scheduled(failure_point: tuple[str, str]) -> None:
        if failure_point in pending_failures:
            pending_failures.remove(failure_point)
            raise InterruptedError("made-up stop")

    def flaky_add(self, tables, label):
        fail_if_scheduled((label, "before"))
        original_add(self, tables, label)
        fail_if_scheduled((label, "after"))

    monkeypatch.setattr(Store, "add", flaky_add)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="made-up stop"):
            JOBS[name](spark, shuffled_dir, store.path)
    assert_matches_sql(
        JOBS[name](spark, shuffled_dir, store.path),
        load_sql(name),
        shuffled_dir,
        at_least=1,
    )
    assert [commit.label for commit in store.commits()] == [
        "batch0",
        "batch1",
        "batch2",
    ]


@pytest.fixture
def inbox(spark, tmp_path):
    """Return a stream of records and a function that writes a new file to its source folder."""
    folder = tmp_path / "inbox"
    folder.mkdir()

    def write_batch(*rows: dict) -> None:
        defaults = {"study_id": 1, "group_number": 1, "entered_at": MIDNIGHT}
        table = arrow_table("ae_records", (defaults | row for row in rows))
        pq.write_table(table, folder / f"{len(list(folder.iterdir()))}.parquet")

    return read_feed(spark, str(folder), "ae_records"), write_batch


def test_later_row_with_null_term_removes_subject_from_any_ae(inbox, store):
    records, write_batch = inbox
    for term, expected_any_ae in [("Rash", 1), (None, 0)]:
        write_batch({"subject_id": "a", "pt": term})
        counts.maintain_overview(records, store).catch_up()
        assert (
            collect_sorted_rows(
                store.read(counts.OVERVIEW).select("n_subjects", "any_ae")
            )
            == [(1, expected_any_ae)] * 2
        )


def test_term_appears_with_earlier_events_once_subject_threshold_is_met(inbox, store):
    records, write_batch = inbox
    for subject, expected in [("a", []), (None, [("Rash", "1", 2, 4)])]:
        write_batch(*[{"subject_id": subject, "pt": "Rash"}] * 2)
        counts.maintain_term_counts(records, store).catch_up()
        assert collect_sorted_rows(counts.read_common_term_counts(store)) == expected


def test_alert_is_written_in_first_batch_containing_its_case(spark, inbox, store):
    records, write_batch = inbox
    for subjects in ("aa", "ab"):
        write_batch(*({"subject_id": subject, "sae": "Yes"} for subject in subjects))
        monitoring.raise_alerts(records, frame(spark, "studies", []), store).catch_up()
    by_batch = [
        collect_sorted_rows(
            store.read(monitoring.ALERTS, [commit]).select("subject_id")
        )
        for commit in store.commits()
    ]
    assert by_batch == [[("a",)], [("b",)]]


def test_late_arriving_record_moves_stopping_rule_trigger_earlier(inbox, store):
    records, write_batch = inbox
    for row_id, subject, hour, expected in [
        (1, "a", 5, []),
        (2, "b", 9, [(2, 2)]),
        (3, "b", 1, [(2, 1)]),
    ]:
        entered_at = MIDNIGHT + timedelta(hours=hour)
        related_sae_fields = {"sae": "Yes", "causality_coded": "Related"}
        write_batch(
            {
                "row_id": row_id,
                "subject_id": subject,
                "entered_at": entered_at,
                **related_sae_fields,
            }
        )
        monitoring.monitor_stopping_rule(records, store).catch_up()
        assert (
            collect_sorted_rows(
                store.read(monitoring.SIGNALS).select("n_subjects", "trigger_row_id")
            )
            == expected
        )


@pytest.mark.parametrize("n_batches", [7, pytest.param(43, marks=pytest.mark.thorough)])
def test_rows_read_per_batch_do_not_grow_with_history(
    spark, tmp_path, rows_read, n_batches
):
    """Each batch contains 40 serious adverse event records for new subjects and one change per record."""
    defaults = {
        "study_id": 1,
        "group_number": 1,
        "sae": "Yes",
        "causality_coded": "Related",
    }
    defaults |= {"entered_at": MIDNIGHT, "changed_at": MIDNIGHT}
    feeds = []
    for table in ("ae_records", "ae_changes"):
        (tmp_path / table).mkdir()
        for batch in range(n_batches):
            rows = (
                {"row_id": i, "change_id": i, "subject_id": str(i), **defaults}
                for i in range(batch, 4000, 100)
            )
            pq.write_table(
                arrow_table(table, rows), tmp_path / table / f"{batch}.parquet"
            )
        feeds.append(read_feed(spark, str(tmp_path / table), table, batch_bytes=1))

    def count_rows_read_per_batch(stream: StoredStream) -> list[int]:
        read_counts = []
        replace(
            stream,
            update=lambda batch: read_counts.append(sum(rows_read()))
            or stream.update(batch),
        ).catch_up()
        return [*read_counts[1:], sum(rows_read())]

    signal_store = Store(spark, tmp_path / "signals", 3)
    follow_up_store = Store(spark, tmp_path / "follow-ups", n_batches + 1)
    for stream in (
        monitoring.monitor_stopping_rule(feeds[0], signal_store),
        monitoring.track_follow_ups(*feeds, follow_up_store),
    ):
        read_counts = count_rows_read_per_batch(stream)
        assert len(read_counts) == n_batches and 0 < max(read_counts[3:]) <= max(
            read_counts[:3]
        )
    assert signal_store.read(monitoring.SIGNALS).first().n_subjects == 40 * n_batches
    assert (
        monitoring.read_follow_ups(follow_up_store).where("n_follow_ups = 1").count()
        == 40 * n_batches
    )


def test_starting_stream_preserves_session_config(spark, inbox, store):
    records, write_batch = inbox
    write_batch({"subject_id": "a", "pt": "Rash"})
    original_conf = spark.conf.getAll
    query = counts.maintain_overview(records, store).start()
    try:
        assert spark.conf.getAll == original_conf
        query.processAllAvailable()
    finally:
        query.stop()
    assert store.read(counts.OVERVIEW).count() == 2
