"""Streaming ingestion of raw CSV lines and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.expressions import alias_columns, sum_columns
from cohortwatch.plans.corrections.merging import get_latest_changes
from cohortwatch.plans.transfers import parsing
from cohortwatch.sources.store import Store, Table
from cohortwatch.sources.workspace import checkpoint
from cohortwatch.streaming.sinks import StoredStream

LOAD_LOG = Table("load_log")
VERSIONS = Table("records", key=("row_id",))


def load_lines(lines: DataFrame, files: DataFrame, store: Store) -> StoredStream:
    """Append each batch's records, quarantined lines and per-file counts in a single commit.

    Headers are read from ``files`` when the stream is set up. Lines from unknown files are quarantined.
    """
    layouts = parsing.file_layouts(files)
    count_exprs = {
        "n_lines": F.count("*"),
        "n_empty": F.count_if(F.col("status") == parsing.EMPTY),
        "n_malformed": F.count_if(parsing.is_malformed()),
        "n_records": F.count_if(parsing.is_record()),
        "n_events": F.count("pt"),
    }

    def process_batch(batch: DataFrame) -> dict[Table, DataFrame]:
        # Unlike a staged table, a checkpoint can be cleaned up by Spark once the batch completes.
        parsed = checkpoint(parsing.parse_lines(batch, layouts))
        return {
            parsing.RECORDS: parsing.records(parsed),
            parsing.QUARANTINE: parsing.quarantine(parsed),
            LOAD_LOG: parsed.groupBy("file_id").agg(*alias_columns(count_exprs)),
        }

    return StoredStream(lines, store, process_batch)


def summarize_load_log(files: DataFrame, store: Store) -> DataFrame:
    """Sum the load log across batches for each known file with at least one ingested line."""
    load_log = store.read(LOAD_LOG)
    totals = load_log.groupBy("file_id").agg(
        *sum_columns(load_log.drop("file_id").columns)
    )
    return files.select("file_id", "trial_code").join(totals, "file_id")


def upsert_latest_versions(changes: DataFrame, store: Store) -> StoredStream:
    """Upsert each record's change with the highest ``change_id`` into ``VERSIONS``, including deletions."""
    return StoredStream(
        get_latest_changes(changes), store, lambda batch: {VERSIONS: batch}
    )
