"""Incidence per study and pooled across each compound's studies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.functions.cohorts import count_subjects, is_placebo
from cohortwatch.functions.flags import is_serious
from cohortwatch.operators.crosstab import CohortColumns, Crosstab
from cohortwatch.operators.skew import skew_aware_join
from cohortwatch.plans.populations import filter_coded_events, filter_cohort_members
from cohortwatch.plans.report.counts import MIN_SUBJECTS, subject_and_event_aggregates


def registry_tables(records: DataFrame, threshold_percent: int = 5) -> DataFrame:
    """Tabulate each study's results in trial registry format, with zeros for unaffected cohorts.

    All terms of ``serious`` events are listed. A term of ``other`` events is listed if it affects
    more than ``threshold_percent`` of the subjects at risk in at least one cohort.
    """
    population = filter_cohort_members(records)
    at_risk = population.groupBy("study_id", "cohort").agg(
        count_subjects().alias("at_risk")
    )
    columns = CohortColumns(at_risk, ["study_id"])
    group_keys = ["study_id", "kind", "pt"]
    events = filter_coded_events(population).withColumn(
        "kind", F.when(is_serious(), "serious").otherwise("other")
    )
    counts = (
        events.groupBy(*group_keys, "cohort")
        .agg(*subject_and_event_aggregates())
        .withColumnRenamed("n_subjects", "n_affected")
    )
    counts = skew_aware_join(
        counts, columns.cohorts, ["study_id", "cohort"], costly=True
    )
    exceeds_threshold = F.bool_or(
        F.col("n_affected") * 100 > F.col("at_risk") * threshold_percent
    )
    table = Crosstab.of(
        counts,
        columns,
        ["kind", "pt"],
        ["n_affected", "n_events"],
        frequent=exceeds_threshold,
    )
    reportable = table.transform(lambda df: df.where("kind = 'serious' OR frequent"))
    return reportable.cells(margin=False).select(
        *group_keys, "cohort", "n_affected", "n_events", "at_risk"
    )


def find_recurring_rare_terms(
    records: DataFrame, studies: DataFrame, min_studies: int = 2
) -> DataFrame:
    """Find terms that at least ``min_studies`` of a compound's studies omit because only one subject had them."""
    study_terms = filter_coded_events(records).groupBy("study_id", "pt")
    study_terms = study_terms.agg(
        *subject_and_event_aggregates(), F.count_if(is_serious()).alias("n_serious")
    )
    study_terms = study_terms.withColumn("hidden", F.col("n_subjects") < MIN_SUBJECTS)
    compound_terms = skew_aware_join(
        study_terms, studies.select("study_id", "compound"), "study_id", costly=True
    )
    compound_terms = compound_terms.groupBy("compound", "pt").agg(
        F.expr("count_if(hidden) AS hiding_studies"),
        F.expr("count_if(NOT hidden) AS showing_studies"),
        F.expr("sum(n_subjects) AS n_subjects"),
        F.expr("sum(IF(hidden, n_events, 0)) AS hidden_events"),
        F.expr("sum(IF(hidden, n_serious, 0)) AS hidden_serious"),
    )
    return compound_terms.where(F.col("hiding_studies") >= min_studies)


def top_terms(records: DataFrame, studies: DataFrame, n_terms: int = 10) -> DataFrame:
    """Return each compound's top ``n_terms`` common terms by actively treated subjects, with placebo counts."""
    arm_records = records.select(
        "row_id", "study_id", "subject_id", "pt", is_placebo().alias("placebo")
    )
    arm_records = skew_aware_join(
        arm_records, studies.select("study_id", "compound"), "study_id"
    )

    def count_subjects_by_arm(
        keys: list[str], active_alias: str, placebo_alias: str
    ) -> DataFrame:
        subjects = (
            arm_records.select(*keys, "placebo", "subject_id").distinct().groupBy(*keys)
        )
        return subjects.agg(
            F.count_if(~F.col("placebo")).alias(active_alias),
            F.count_if("placebo").alias(placebo_alias),
        )

    term_counts = count_subjects_by_arm(["compound", "pt"], "n_active", "n_placebo")
    term_counts = term_counts.where(
        F.isnotnull("pt") & (F.col("n_active") >= MIN_SUBJECTS)
    )
    # Spark also applies the rank limit before the shuffle, so no task receives all of a compound's terms.
    rank = F.row_number().over(
        Window.partitionBy("compound").orderBy(F.desc("n_active"), "pt")
    )
    ranked_terms = term_counts.withColumn("term_rank", rank).where(
        F.col("term_rank") <= n_terms
    )
    ranked_terms = ranked_terms.join(
        count_subjects_by_arm(["compound"], "active_denom", "placebo_denom"), "compound"
    )
    return ranked_terms.select(
        "compound",
        "term_rank",
        "pt",
        "n_active",
        "active_denom",
        "n_placebo",
        "placebo_denom",
    )
