"""Jobs that build reports and datasets for regulators and researchers from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.plans.corrections.merging import apply_corrections
from cohortwatch.plans.regulatory import (
    annual,
    expedited,
    integrated,
    release,
    submission,
)
from cohortwatch.plans.subjects.assembly import UNENROLLED, unenrolled_events
from cohortwatch.plans.transfers import loading, validation
from cohortwatch.sources.store import Store, get_output_store
from cohortwatch.sources.tables import read_tables


def annual_safety_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each compound's new and cumulative serious events by year, and store the case listing."""
    records, subjects, studies = read_tables(
        spark, data_dir, "ae_records", "subjects", "studies"
    )
    store = get_output_store(spark, output_dir, "annual-update")
    calendars = annual.study_calendars(studies)
    store.replace({annual.CASES: annual.serious_cases(records, calendars)})
    return annual.yearly_totals(store.read(annual.CASES), subjects, calendars)


def expedited_case_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the expedited reports required for serious reactions, and list them with their due dates."""
    reports = expedited.case_reports(
        *read_tables(spark, data_dir, "ae_records", "ae_changes")
    )
    store = get_output_store(spark, output_dir, "case-reports")
    store.replace({expedited.CASE_REPORTS: reports})
    return store.read(expedited.CASE_REPORTS).select(
        "row_id",
        "report_no",
        "version_no",
        "report_kind",
        "study_id",
        "subject_id",
        "pt",
        "outcome",
        "due_date",
    )


def integrated_safety_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pool the corrected records with each external trial's latest valid transfer, and publish one term table."""
    files, lines, dictionary = read_tables(
        spark, data_dir, "csv_files", "csv_lines", "term_dictionary"
    )
    validation_result = validation.validate(files, lines, keep=True)
    transferred = loading.get_transfer_records(
        validation_result, loading.get_latest_transfers(files, validation_result)
    )
    in_house = apply_corrections(
        *read_tables(spark, data_dir, "ae_records", "ae_changes")
    )
    pooled = integrated.pool_records(in_house, transferred, dictionary)
    store = get_output_store(spark, output_dir, "integrated")
    tables = {
        integrated.POOLED_RECORDS: pooled,
        integrated.TERM_TABLE: integrated.term_table(pooled),
    }
    store.replace(tables | {validation.REJECTIONS: validation_result.refusals})
    return store.read(integrated.TERM_TABLE)


def submission_event_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the event-level analysis dataset for a submission, quarantining events of unenrolled subjects."""
    records, subjects, dictionary = read_tables(
        spark, data_dir, "ae_records", "subjects", "term_dictionary"
    )
    events = submission.analysis_events(records, subjects, dictionary)
    store = get_output_store(spark, output_dir, "submission")
    store.replace(
        {
            submission.ANALYSIS_EVENTS: events,
            UNENROLLED: unenrolled_events(subjects, records),
        }
    )
    return store.read(submission.ANALYSIS_EVENTS)


def deidentified_data_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: str | None = None,
    key_dir: str | None = None,
) -> DataFrame:
    """Store de-identified subject-level data for external researchers, and return it with the confidential ids.

    The re-identification key is written to ``key_dir``, which defaults to the release path with a ``-key`` suffix.
    The ``seed`` is not stored in either location. If it is omitted, a secret seed is derived from the roster.
    """
    subjects, records = read_tables(spark, data_dir, "subjects", "ae_records")
    deidentified = release.deidentify(
        subjects, records, release.seed_from_roster(subjects) if seed is None else seed
    )
    public_store = get_output_store(spark, output_dir, "release")
    deidentified.publish(
        public_store, Store(spark, key_dir or f"{public_store.path}-key")
    )
    return deidentified.rows


def release_disclosure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before a release, count each study's subjects at risk of re-identification from a known cohort or term."""
    subjects, records = read_tables(spark, data_dir, "subjects", "ae_records")
    return release.disclosure_risks(
        release.deidentify(subjects, records, release.seed_from_roster(subjects)).rows
    )
