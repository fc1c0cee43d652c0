"""Term-level jobs over adverse event records and the term dictionary."""

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.plans.terms import association, recoding
from cohortwatch.sources.store import get_output_store
from cohortwatch.sources.tables import read_table, read_tables


def term_recode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the records with retired terms recoded, and return a per-term summary."""
    records, dictionary = read_tables(spark, data_dir, "ae_records", "term_dictionary")
    term_mapping = recoding.resolve_dictionary(dictionary)
    get_output_store(spark, output_dir, "recoded").replace(
        {recoding.RECODED: recoding.recode(records, term_mapping)}
    )
    return recoding.recoding_summary(records, term_mapping)


def term_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of terms that co-occur in the same subjects, and compute their lift."""
    return association.cooccurring_terms(read_table(spark, data_dir, "ae_records"))


def term_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequently co-occurring terms into candidate syndromes."""
    return association.cluster_terms(read_table(spark, data_dir, "ae_records"))
