"""Incrementally maintain a table of the records from each trial's latest valid transfer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.cohorts import count_subjects
from cohortwatch.operators.skew import skew_aware_join
from cohortwatch.plans.populations import pool_placebo
from cohortwatch.plans.transfers import parsing
from cohortwatch.plans.transfers.validation import ValidationResult, validate
from cohortwatch.sources.store import Store, Table
from cohortwatch.sources.workspace import checkpoint

TRANSFERS = Table("transfers", key=("trial_code",))
TRIAL_RECORDS = Table("records", key=("trial_code",), listed_in=TRANSFERS)
REJECTIONS = Table("refusals", key=("file_id",))


def load_transfers(files: DataFrame, lines: DataFrame, store: Store) -> None:
    """Replace each trial's records with its latest accepted file, if that file is newer than the stored one.

    Each file is a full snapshot, so a file without records clears its trial. Other trials' records are
    neither read nor rewritten. The load is idempotent, and files may arrive in any order.
    """
    validation = validate(files, lines, keep=True)
    latest = get_latest_transfers(files, validation)
    if not store.is_empty():
        stored = store.read(TRANSFERS).select(
            "trial_code", F.struct("received_at", "file_id").alias("stored")
        )
        updates = latest.join(stored, "trial_code", "left").where(
            "stored IS NULL OR (received_at, file_id) > stored"
        )
        latest = checkpoint(updates.drop("stored"))
    records = get_transfer_records(validation, latest)
    store.add(
        {TRANSFERS: latest, TRIAL_RECORDS: records, REJECTIONS: validation.refusals},
        "load",
    )


def get_latest_transfers(files: DataFrame, validation: ValidationResult) -> DataFrame:
    """Return ``received_at`` and ``file_id`` of each trial's latest accepted file, breaking ties by highest id."""
    by_trial = validation.accepted(files).groupBy("trial_code")
    latest = by_trial.agg(F.max(F.struct("received_at", "file_id")).alias("transfer"))
    return checkpoint(latest.select("trial_code", "transfer.*"))


def get_transfer_records(
    validation: ValidationResult, transfers: DataFrame
) -> DataFrame:
    """Return the records of the files in ``transfers``, each with its ``trial_code``."""
    return skew_aware_join(
        parsing.records(validation.parsed), transfers.drop("received_at"), "file_id"
    )


def summarize_stored_cohorts(store: Store) -> DataFrame:
    """Return the source file and the record, event and subject counts for each stored trial and cohort."""
    by_cohort = pool_placebo(store.read(TRIAL_RECORDS)).groupBy(
        "trial_code", "cohort", "label", "file_id"
    )
    return by_cohort.agg(
        F.count("*").alias("n_records"),
        F.count("pt").alias("n_events"),
        count_subjects().alias("n_subjects"),
    )
