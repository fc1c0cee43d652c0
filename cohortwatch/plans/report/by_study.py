"""Per-study tables 1 to 3, written to one long-format table in resumable batches."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.operators.skew import skew_aware_join
from cohortwatch.plans.report.summaries import SummaryTables
from cohortwatch.sources.store import Store, Table
from cohortwatch.sources.tables import REPORT_COLUMNS
from cohortwatch.sources.workspace import stage

STUDIES = Table("studies")
RESULTS = Table("results")

RECORDS_PER_COMMIT = 2_000_000_000


def report_studies(
    records: DataFrame, store: Store, records_per_commit: int = RECORDS_PER_COMMIT
) -> None:
    """Append the report tables for every study in ``records`` that is not yet in ``store``.

    Whole studies are committed in batches of about ``records_per_commit`` records, so an interruption
    loses at most one batch, and a rerun processes only the missing studies.
    """
    records = records.select(
        "study_id", *REPORT_COLUMNS, *{"row_id"}.intersection(records.columns)
    )
    is_resuming = not store.is_empty()
    pending = (
        skew_aware_join(records, store.read(STUDIES), "study_id", "left_anti")
        if is_resuming
        else records
    )
    n_records = pending.count()
    if is_resuming and n_records == 0:
        return
    for batch in _split_into_batches(
        pending, math.ceil(n_records / records_per_commit)
    ):
        summaries = SummaryTables(batch, by=["study_id"])
        results = (
            summaries.cells(clustered=True)
            .drop("label", "col_no")
            .sortWithinPartitions("study_id")
        )
        store.add(
            {STUDIES: summaries.groups.select("study_id"), RESULTS: results}, "wave"
        )


def read_study(store: Store, study_id: int) -> DataFrame:
    """Read the stored results for one study.

    Files are sorted by study, so Parquet statistics allow other studies to be skipped. Partitioning
    by study would give the same pruning but create millions of small files.
    """
    return store.read(RESULTS).where(F.col("study_id") == study_id)


def _split_into_batches(records: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    if n_batches <= 1:
        yield records
        return
    batched = records.withColumn(
        "wave", F.pmod(F.xxhash64("study_id"), F.lit(n_batches))
    )
    batched = stage(batched.hint("rebalance", "wave"), "wave")
    for batch_id in range(n_batches):
        yield batched.where(F.col("wave") == batch_id).drop("wave")
