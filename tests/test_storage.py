"""Tests for ``Store`` and the shared staging and checkpoint folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cohortwatch.sources import workspace
from cohortwatch.sources.store import Store, Table, with_pushdown_filter
from tests.comparing import collect_sorted_rows

LOG_TABLE = Table("log")
GROUPS_TABLE = Table("groups", key=("key",))
MEMBERS_TABLE = Table("members", key=("key",), listed_in=GROUPS_TABLE)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key string, value int")


def list_files(folder: str) -> set[Path]:
    return {path for path in Path(folder).rglob("*") if path.is_file()}


@pytest.mark.parametrize(("max_parts", "n_commits"), [(9, 3), (3, 4), (2, 5)])
def test_commits_append_or_upsert_regardless_of_compaction(
    spark, tmp_path, pairs, max_parts, n_commits
):
    store = Store(spark, tmp_path, max_parts)
    initial_df = pairs(("a", 1), ("b", 1), ("c", 1), (None, 1))
    store.add(
        {LOG_TABLE: initial_df, GROUPS_TABLE: initial_df, MEMBERS_TABLE: initial_df}
    )
    updates_df = pairs(("a", 2), ("b", 2), (None, 2))
    store.add(
        {
            LOG_TABLE: updates_df,
            GROUPS_TABLE: updates_df,
            MEMBERS_TABLE: pairs(("a", 2), ("a", 3)),
        }
    )
    store.add({LOG_TABLE: pairs(), GROUPS_TABLE: pairs(), MEMBERS_TABLE: pairs()})

    reopened_store = Store(spark, store.path)
    assert len(reopened_store.commits()) == n_commits
    assert reopened_store.read(LOG_TABLE).count() == 7
    assert collect_sorted_rows(reopened_store.read(GROUPS_TABLE)) == [
        ("a", 2),
        ("b", 2),
        ("c", 1),
        (None, 2),
    ]
    assert collect_sorted_rows(reopened_store.read(MEMBERS_TABLE)) == [
        ("a", 2),
        ("a", 3),
        ("c", 1),
    ]


@pytest.mark.parametrize("wanted", [[], [7, 7990], range(1000, 1300)])
def test_pushdown_filter_skips_most_rows_of_sorted_table(
    spark, store, configure, rows_read, wanted
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    table = Table("numbers", sorted_by=("id",))
    store.replace({table: spark.range(8000).repartition(5)})
    filtered_df = with_pushdown_filter(
        store.read(table),
        spark.createDataFrame([(key,) for key in wanted], "id bigint"),
        "id",
    )
    rows_read()
    assert {row.id for row in filtered_df.collect()} == set(wanted) and sum(
        rows_read()
    ) < 3000


def test_empty_partitioned_table_preserves_schema(spark, store, pairs):
    table = Table("parts", partition_by="key")
    store.replace({table: pairs()})
    assert Store(spark, store.path).read(table).dtypes == pairs().dtypes


def test_replace_supersedes_old_rows_without_deleting_files(store, pairs):
    store.replace({LOG_TABLE: pairs(("old", 1))})
    snapshot_df = store.read(LOG_TABLE)
    files_before = list_files(store.path)
    store.replace({LOG_TABLE: pairs(("new", 2))})
    assert (
        collect_sorted_rows(snapshot_df),
        collect_sorted_rows(store.read(LOG_TABLE)),
    ) == ([("old", 1)], [("new", 2)])
    assert files_before < list_files(store.path)


def test_failed_commit_exposes_no_partial_writes(store, pairs):
    store.add({LOG_TABLE: pairs(("a", 1)), GROUPS_TABLE: pairs(("a", 1))})
    failing_df = pairs(("a", 2)).withColumn(
        "value", F.raise_error("made-up failure").cast("int")
    )
    with pytest.raises(Exception, match="made-up failure"):
        store.add({LOG_TABLE: pairs(("a", 2)), GROUPS_TABLE: failing_df})
    assert collect_sorted_rows(store.read(LOG_TABLE)) == [("a", 1)]
    store.add({LOG_TABLE: pairs(("a", 3)), GROUPS_TABLE: pairs(("a", 3))})
    assert collect_sorted_rows(store.read(LOG_TABLE)) == [("a", 1), ("a", 3)]


def test_read_before_first_commit_raises(store):
    with pytest.raises(FileNotFoundError, match="Nothing has been committed"):
        store.read(LOG_TABLE)


def test_store_path_supports_spaces_and_glob_characters(spark, tmp_path, pairs):
    store = Store(spark, tmp_path / "phase [1] {a,b} 5%")
    store.add({LOG_TABLE: pairs(("a", 1))})
    assert collect_sorted_rows(Store(spark, store.path).read(LOG_TABLE)) == [("a", 1)]


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_folder = spark.conf.get(workspace.CHECKPOINT_SETTING)
    assert all(
        shared_folder in file for file in workspace.stage(spark.range(3)).inputFiles()
    )
    workspace.checkpoint(spark.range(3))
    assert shared_folder in spark.sparkContext.getCheckpointDir()


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf=SimpleNamespace(get=lambda name, default: default)
    )
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_shared_folder(session)


def test_update_lists_commits_once_to_read_and_once_to_write(store, pairs, monkeypatch):
    store.add({GROUPS_TABLE: pairs(("a", 1))})
    calls = []
    original_list_commits = store._list_commits
    monkeypatch.setattr(
        store, "_list_commits", lambda: calls.append(1) or original_list_commits()
    )
    with store.updating():
        assert not store.is_empty()
        store.add(
            {
                GROUPS_TABLE: store.read(GROUPS_TABLE).withColumn(
                    "value", F.col("value") + 1
                )
            }
        )
        assert collect_sorted_rows(store.read(GROUPS_TABLE)) == [("a", 2)]
    assert len(calls) == 2


def test_update_is_rejected_after_concurrent_write(spark, store, pairs):
    store.add({GROUPS_TABLE: pairs(("a", 1))})
    with pytest.raises(RuntimeError, match="Another job"), store.updating():
        incremented_df = store.read(GROUPS_TABLE).withColumn(
            "value", F.col("value") + 1
        )
        Store(spark, store.path).add({GROUPS_TABLE: pairs(("a", 10))})
        store.add({GROUPS_TABLE: incremented_df})
    assert collect_sorted_rows(store.read(GROUPS_TABLE)) == [("a", 10)]
