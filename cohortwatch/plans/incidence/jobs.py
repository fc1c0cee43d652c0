"""Job entry points for incidence tables computed from the records and their lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.plans.incidence import by_cohort, by_study
from cohortwatch.sources.tables import read_table, read_tables


def term_incidence_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabulate all terms of related, special-interest, serious, fatal and discontinuation events."""
    return by_cohort.incidence_by_category(read_table(spark, data_dir, "ae_records"))


def worst_severity_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabulate subjects by term and severity, counting each once at their worst grade."""
    return by_cohort.incidence_by_worst_severity(
        read_table(spark, data_dir, "ae_records")
    )


def organ_class_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabulate subjects and events by organ class, with each class's terms nested beneath it."""
    return by_cohort.incidence_by_organ_class(
        *read_tables(spark, data_dir, "ae_records", "term_dictionary")
    )


def basket_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subjects and events for each term basket, including nested baskets."""
    return by_cohort.incidence_by_basket(
        *read_tables(spark, data_dir, "ae_records", "term_baskets")
    )


def treatment_emergent_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute table 2 for treatment-emergent events, using the roster's dosed subjects as the denominator."""
    return by_cohort.tabulate_treatment_emergent(
        *read_tables(spark, data_dir, "subjects", "ae_records")
    )


def registry_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare each study's registry results: all serious terms, and other terms above 5% in any cohort."""
    return by_study.registry_tables(read_table(spark, data_dir, "ae_records"))


def hidden_rare_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that individual studies omit as rare but that recur across a compound's studies."""
    return by_study.find_recurring_rare_terms(
        *read_tables(spark, data_dir, "ae_records", "studies")
    )


def top_terms_by_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each compound's ten most common terms under active treatment, with their placebo counts."""
    return by_study.top_terms(*read_tables(spark, data_dir, "ae_records", "studies"))
