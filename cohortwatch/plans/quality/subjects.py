"""Subject-level checks on the report's denominators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.plans.populations import filter_cohort_members, pool_placebo


def find_miscounted_subjects(records: DataFrame) -> DataFrame:
    """Return subjects in multiple cohorts, or excluded from "Any AE" by a null-term record despite having events."""
    cohort_counts = filter_cohort_members(records).groupBy("subject_id", "cohort")
    cohort_counts = cohort_counts.agg(
        F.count("*").alias("n_rows"), F.count("pt").alias("n_events")
    )
    subjects = cohort_counts.groupBy("subject_id").agg(
        F.expr("count(*) AS n_cohorts"),
        F.expr("array_join(sort_array(collect_list(cohort)), ',') AS cohorts"),
        F.expr("bool_or(n_events > 0 AND n_events < n_rows) AS loses_any_ae"),
        F.expr("sum(n_events) AS n_events"),
    )
    return subjects.where("n_cohorts > 1 OR loses_any_ae")


def find_roster_discrepancies(records: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return subjects whose records do not match the enrolment roster.

    ``problem`` is ``not_enrolled`` or ``no_records`` if the subject is missing from one side, and
    ``differs`` if the study or cohort does not match. ``n_differing`` counts the mismatched records.
    """
    assignment = F.struct("study_id", "cohort")
    recorded = (
        pool_placebo(records)
        .where("subject_id IS NOT NULL")
        .groupBy("subject_id", assignment.alias("recorded"))
    )
    enrolled = pool_placebo(subjects).select("subject_id", assignment.alias("enrolled"))
    joined = recorded.count().join(enrolled, "subject_id", "full")
    unmatched_reason = F.when(F.isnull("enrolled"), "not_enrolled").when(
        F.isnull("count"), "no_records"
    )
    comparison = joined.groupBy(
        "subject_id", unmatched_reason.otherwise("differs").alias("problem")
    ).agg(
        F.expr("coalesce(sum(count), 0) AS n_rows"),
        F.expr("sum(IF(recorded <> enrolled, count, 0)) AS n_differing"),
    )
    return comparison.where("problem <> 'differs' OR n_differing > 0")
