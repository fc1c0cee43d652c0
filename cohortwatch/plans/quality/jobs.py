"""Data quality jobs for the records, subject roster, studies and term dictionary."""

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.plans.quality import records, sites, subjects
from cohortwatch.sources.store import get_output_store
from cohortwatch.sources.tables import read_table, read_tables


def record_edit_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every record before reporting, and store the rule violations for sites to resolve."""
    findings = records.find_rule_violations(
        *read_tables(spark, data_dir, "ae_records", "term_dictionary")
    )
    store = get_output_store(spark, output_dir, "edit-checks")
    store.replace({records.FINDINGS: findings})
    return store.read(records.FINDINGS)


def coded_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the coded values that the report matches on, flagging variants that it silently misses."""
    return records.profile_coded_values(read_table(spark, data_dir, "ae_records"))


def duplicate_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate events, which inflate table 3 and the listing."""
    return records.find_duplicate_events(read_table(spark, data_dir, "ae_records"))


def data_cut_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each study's term counts at its interim data cut with the current counts."""
    return records.compare_with_data_cut(
        *read_tables(spark, data_dir, "ae_records", "studies")
    )


def miscounted_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subjects who are double-counted in "All", or excluded from "Any AE" despite having events."""
    return subjects.find_miscounted_subjects(read_table(spark, data_dir, "ae_records"))


def roster_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the records with the enrolment roster to find missing or mismatched subjects."""
    return subjects.find_roster_discrepancies(
        *read_tables(spark, data_dir, "ae_records", "subjects")
    )


def site_reporting_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute site reporting rates to detect under- or over-reporting within each study."""
    return sites.reporting_rates(
        *read_tables(spark, data_dir, "subjects", "ae_records")
    )


def audit_sample(spark: SparkSession, data_dir: str, *, seed: int = 0) -> DataFrame:
    """Draw a reproducible sample of each site's subjects for source data verification."""
    return sites.sample_for_source_verification(
        *read_tables(spark, data_dir, "subjects", "ae_records"), seed=seed
    )
