"""Test that results are unchanged when lost shuffle output is recomputed, as after an executor failure."""

import pytest

from cohortwatch.llm import jobs
from cohortwatch.llm.chat_trees import build_chat_trees
from cohortwatch.llm.token_counts import with_token_counts
from cohortwatch.sources.tables import read_table
from tests.comparing import collect_sorted_rows


def chat_trees(spark, data_dir: str):
    return build_chat_trees(read_table(spark, data_dir, "conversations"), max_tokens=40)


def spliced_counts(spark, data_dir: str):
    return with_token_counts(
        read_table(spark, data_dir, "documents"), chunk_bytes=1000
    ).drop("text")


def drop_half_of_shuffle_outputs(spark) -> int:
    """Unregister the shuffle output of every second map task and return the number of outputs dropped."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    shuffle_statuses = tracker.shuffleStatuses().valuesIterator()
    n_dropped = 0
    while shuffle_statuses.hasNext():
        status = shuffle_statuses.next()
        n_before = status.numAvailableMapOutputs()
        for map_index in range(0, n_before, 2):
            status.removeMapOutput(map_index, shuffle_server_id)
        n_dropped += n_before - status.numAvailableMapOutputs()
    tracker.incrementEpoch()
    return n_dropped


@pytest.mark.parametrize(
    "job",
    [
        chat_trees,
        spliced_counts,
        jobs.packed_pieces,
        jobs.repeated_strings,
        jobs.archived_pages,
    ],
)
def test_results_are_unchanged_after_partial_shuffle_loss(
    spark, small_dir, configure, rows_read, job
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    result_df = job(spark, small_dir)
    expected = collect_sorted_rows(result_df)
    rows_read()
    assert drop_half_of_shuffle_outputs(spark) > 0
    assert collect_sorted_rows(result_df) == expected != []
    assert sum(rows_read()) > 0
