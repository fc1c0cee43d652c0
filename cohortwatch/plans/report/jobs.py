"""Jobs that build the report and its components from the ``ae_records`` table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.functions.cells import count_percent_cell, rounded_percent
from cohortwatch.functions.flags import LENIENT_FLAGS
from cohortwatch.operators.crosstab import with_all_margin
from cohortwatch.plans import populations
from cohortwatch.plans.populations import filter_cohort_members
from cohortwatch.plans.report import by_study, counts, flag_views, labels, listing
from cohortwatch.plans.report.documents import DOCUMENTS, Documents
from cohortwatch.plans.report.inputs import records_from_table
from cohortwatch.plans.report.publishing import create_report
from cohortwatch.plans.report.summaries import (
    EVENT_FREQUENCY,
    OVERVIEW,
    SUBJECT_INCIDENCE,
    CohortFaultError,
    SummaryTables,
    SummarySpec,
)
from cohortwatch.sources.store import Store, Table, get_output_store
from cohortwatch.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

FAULTS = Table("faults")


def ae_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the four report tables, publish them atomically, and return them as lines of text.

    If cohort keys and labels are not one-to-one, nothing is published; the faults are logged, and all
    are written to the ``FAULTS`` table in the output's ``faults`` directory.
    """
    report = create_report(_records(spark, data_dir))
    store = get_output_store(spark, output_dir, "report")
    try:
        report.publish(store.path)
    except CohortFaultError as error:
        _write_faults(error, store, "The report is not published")
    return report.lines()


def ae_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish table 1: each cohort's subjects with any event, reaction, serious event, death and so on."""
    return _publish_table(OVERVIEW, spark, data_dir, output_dir).drop("is_total")


def ae_subject_incidence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish table 2: the count and percentage of each cohort's subjects with each common term."""
    return _publish_table(SUBJECT_INCIDENCE, spark, data_dir, output_dir)


def ae_event_frequency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish table 3: the count and percentage of each cohort's events for each common term."""
    return _publish_table(EVENT_FREQUENCY, spark, data_dir, output_dir)


def ae_listing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return table 4, all events by cohort, randomisation number and start date, and write it with display headings."""
    events = listing.event_listing(records_from_table(_records(spark, data_dir)))
    get_output_store(spark, output_dir, "listing").replace(
        {Table("table_4"): listing.with_headings(events)}
    )
    return events


def ae_report_by_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    records_per_commit: int = by_study.RECORDS_PER_COMMIT,
) -> DataFrame:
    """Write tables 1 to 3 of every study as one long-format table; a rerun appends only the missing studies.

    An interrupted run loses at most one batch of about ``records_per_commit`` records.
    """
    store = get_output_store(spark, output_dir, "study-reports")
    records = records_from_table(_records(spark, data_dir), also=["study_id"])
    by_study.report_studies(records, store, records_per_commit)
    return store.read(by_study.RESULTS)


def paged_study_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each study's four tables as one paginated, printable document, and return each row's page and line."""
    documents = Documents.of(
        records_from_table(_records(spark, data_dir), also=["study_id", "row_id"])
    )
    get_output_store(spark, output_dir, "documents").replace(
        {DOCUMENTS: documents.text()}
    )
    return documents.index()


def ae_overview_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare subject counts under the overview's exact-match rules with those under lenient rules."""
    return flag_views.compare_rules(_records(spark, data_dir), LENIENT_FLAGS)


def overview_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each overview count to its subjects and their matching records."""
    return flag_views.drill_down(_records(spark, data_dir))


def subgroup_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break the overview down by sex and age band, including all subtotals."""
    return flag_views.overview_by_subgroup(
        *read_tables(spark, data_dir, "ae_records", "subjects")
    )


def subject_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the subject-level safety dataset: six flags for each subject and cohort."""
    return counts.subject_flags(filter_cohort_members(_records(spark, data_dir))).drop(
        "n_events"
    )


def flag_counts_transposed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's overview transposed, with one row per cohort and one count column per flag."""
    totals = counts.flag_counts(
        filter_cohort_members(_records(spark, data_dir)), ["study_id"]
    )
    return with_all_margin(totals.drop("n_events"), ["study_id"])


def pool_placebo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's cohort after pooling placebo rows across dose groups."""
    pooled = populations.pool_placebo(_records(spark, data_dir))
    return pooled.select(
        "row_id", "study_id", "subject_id", "pt", "cohort", "label", "pooled"
    )


def cohort_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each study's cohorts with label, column position and denominators, flagging missing or ambiguous labels."""
    return labels.cohort_lookup(
        populations.pool_placebo(_records(spark, data_dir)), ["study_id"]
    )


def common_term_events(
    spark: SparkSession, data_dir: str, *, min_subjects: int = counts.MIN_SUBJECTS
) -> DataFrame:
    """Extract the events counted in tables 2 and 3, each with the number of subjects who had its term."""
    columns = ["row_id", "study_id", "subject_id", "pt", "start_date"]
    events = counts.common_term_events(
        _records(spark, data_dir).select(*columns), min_subjects
    )
    return events.select(*columns, "n_subjects")


def count_percent_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every distinct pair of term count and event total across the studies' dose groups, plus 0% and 100%."""
    group_keys = ["study_id", "group_number"]
    term_counts = (
        _records(spark, data_dir)
        .groupBy(*group_keys, "pt")
        .agg(F.count("pt").alias("n"))
    )
    # Counts that sum to d have fewer than sqrt(2d) + 1 distinct values, so the collected set stays small.
    groups = term_counts.groupBy(*group_keys).agg(
        F.collect_set("n").alias("counts"), F.sum("n").alias("denom")
    )
    proportions = groups.selectExpr(
        "explode(concat(counts, array(0L, denom))) AS n", "denom"
    ).distinct()
    return proportions.withColumns(
        {
            "percent": rounded_percent("n", "denom"),
            "cell": count_percent_cell("n", "denom"),
        }
    )


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ae_records")


def _publish_table(
    table: SummarySpec, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Write the table in wide format unless there are cohort faults, and always return it in long format."""
    summaries = SummaryTables(records_from_table(_records(spark, data_dir)), [table])
    name = f"table_{table.number}"
    store = get_output_store(spark, output_dir, name)
    try:
        store.replace({Table(name): summaries.wide(table)})
    except CohortFaultError as error:
        _write_faults(error, store, f"The wide form of {name} is withheld")
    return summaries.cells().drop("table_no")


def _write_faults(error: CohortFaultError, store: Store, outcome: str) -> None:
    """Log the faults and write them to a separate store, so that an earlier valid report stays published."""
    Store(store.spark, f"{store.path}/{FAULTS.name}").replace({FAULTS: error.table})
    log.warning("%s. %s", outcome, error)
