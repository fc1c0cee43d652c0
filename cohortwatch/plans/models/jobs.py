"""Job entry points for models trained on the records, subject roster and term dictionary."""

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.plans.models import clustering, scoring
from cohortwatch.plans.models.autocoding import TermCoder, split_for_coding
from cohortwatch.sources.store import get_output_store
from cohortwatch.sources.tables import read_table, read_tables


def term_autocoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a coder on the coded events, save it, and predict a term for every reported wording."""
    records, dictionary = read_tables(spark, data_dir, "ae_records", "term_dictionary")
    split_records = split_for_coding(records, dictionary)
    store = get_output_store(spark, output_dir, "term-coder")
    TermCoder.train(split_records.where("split = 'train'"), dictionary).save(store)
    return (
        TermCoder.load(store)
        .code(split_records)
        .select("row_id", "split", "predicted_pt")
    )


def serious_event_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each event is to be serious, so that unlabelled events can be ranked."""
    return scoring.predict_seriousness(
        *read_tables(spark, data_dir, "ae_records", "subjects")
    )


def discontinuation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from baseline features which subjects will discontinue treatment because of an event."""
    return scoring.predict_discontinuation_risk(
        *read_tables(spark, data_dir, "subjects", "ae_records")
    )


def subject_safety_clusters(
    spark: SparkSession, data_dir: str, *, seed: int = 0
) -> DataFrame:
    """Cluster subjects by their reported terms to identify typical safety profiles."""
    return clustering.assign_safety_clusters(
        read_table(spark, data_dir, "ae_records"), seed=seed
    )
