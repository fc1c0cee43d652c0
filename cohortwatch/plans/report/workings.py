"""Intermediate report results, one per job, for auditing a published figure step by step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.functions.cells import rounded_percent
from cohortwatch.operators import reshape
from cohortwatch.operators.crosstab import CohortColumns, Crosstab, with_all_margin
from cohortwatch.operators.ordering import number_rows
from cohortwatch.plans.populations import filter_coded_events, filter_cohort_members
from cohortwatch.plans.report import counts
from cohortwatch.plans.report.summaries import OVERVIEW, SummaryTables
from cohortwatch.sources.tables import REPORT_COLUMNS, read_table
from cohortwatch.sources.workspace import checkpoint


def event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event records, excluding placeholder rows for event-free subjects."""
    return filter_coded_events(read_table(spark, data_dir, "ae_records")).select(
        "row_id", "study_id", *REPORT_COLUMNS
    )


def subjects_per_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subjects per cohort (the denominators of tables 1 and 2)."""
    return counts.cohort_sizes(_read_pooled_records(spark, data_dir)).drop("n_events")


def events_per_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per cohort, including rare terms (the denominators of table 3)."""
    return counts.cohort_sizes(_read_pooled_records(spark, data_dir)).drop("n_subjects")


def flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subjects with each flag per cohort (the numerators of table 1)."""
    return counts.flag_counts(_read_pooled_records(spark, data_dir)).drop("n_events")


def unpivot_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the flag counts to one row per cohort and flag."""
    return reshape.to_long(flag_counts(spark, data_dir), ["cohort"], "flag", "n")


def transpose_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose the flag counts to one row per flag and one column per cohort key."""
    return reshape.transpose(checkpoint(flag_counts(spark, data_dir)), "cohort", "flag")


def term_subject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct subjects per term across all cohorts, which determines whether the term is common."""
    return counts.term_subject_counts(_read_pooled_records(spark, data_dir))


def subjects_per_term_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subjects per common term in each cohort where it occurs (the numerators of table 2)."""
    return counts.common_term_counts(_read_pooled_records(spark, data_dir)).drop(
        "n_events"
    )


def events_per_term_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per common term in each cohort where it occurs (the numerators of table 3)."""
    return counts.common_term_counts(_read_pooled_records(spark, data_dir)).drop(
        "n_subjects"
    )


def all_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an "All" cohort to the common term counts by summing across cohorts."""
    return with_all_margin(
        counts.common_term_counts(_read_pooled_records(spark, data_dir)), ["pt"]
    )


def cohort_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill the common term counts so that every cohort has a row for every term."""
    return _build_term_grid(spark, data_dir).select(
        "pt", "cohort", "n_subjects", "n_events"
    )


def subject_denominators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each count in table 2 with its subject denominator."""
    return _build_term_grid(spark, data_dir).selectExpr(
        "pt", "cohort", "n_subjects AS n", "cohort_subjects AS denom"
    )


def event_denominators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each count in table 3 with its event denominator, which may be 0."""
    return _build_term_grid(spark, data_dir).selectExpr(
        "pt", "cohort", "n_events AS n", "cohort_events AS denom"
    )


def percent_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each percentage in table 3 before and after rounding to one decimal place."""
    percent_cols = {
        "unrounded": F.try_divide("n", "denom") * 100,
        "percent": rounded_percent("n", "denom"),
    }
    return event_denominators(spark, data_dir).withColumns(percent_cols)


def order_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the common terms by their "All" subject count (the row order of table 2)."""
    totals = (
        subjects_per_term_cohort(spark, data_dir)
        .groupBy("pt")
        .agg(F.sum("n_subjects").alias("total"))
    )
    return number_rows(totals, [F.desc("total"), "pt"])


def pivot_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot subject counts per common term to one column per cohort key, leaving missing counts null."""
    return reshape.to_wide(
        checkpoint(subjects_per_term_cohort(spark, data_dir)),
        ["pt"],
        "cohort",
        "n_subjects",
    )


def pivot_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot event counts per common term to one column per cohort key, filling missing counts with 0."""
    return reshape.to_wide(
        checkpoint(events_per_term_cohort(spark, data_dir)),
        ["pt"],
        "cohort",
        "n_events",
        fill=0,
    )


def label_cohort_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort key and header label for each column of tables 1 to 3."""
    summary_tables = SummaryTables(
        read_table(spark, data_dir, "ae_records"), [OVERVIEW], flags=()
    )
    return summary_tables.cells().select("col_no", "cohort", "label")


def _read_pooled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_cohort_members(read_table(spark, data_dir, "ae_records"))


def _build_term_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    records = _read_pooled_records(spark, data_dir)
    columns = CohortColumns(
        counts.cohort_sizes(records).toDF("cohort", "cohort_subjects", "cohort_events")
    )
    return Crosstab.of(
        counts.common_term_counts(records), columns, ["pt"], ["n_subjects", "n_events"]
    ).cells()
