"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
data directory. All but the last preserve their input columns, including any extra columns regardless of name.
Every stage processes texts of any length without truncation, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.llm.decontamination import decontaminate
from cohortwatch.llm.host_quality import filter_by_quality
from cohortwatch.llm.jobs import place_documents
from cohortwatch.llm.secret_scan import redact_secrets
from cohortwatch.llm.simhash import drop_near_duplicates
from cohortwatch.sources.tables import read_table
from cohortwatch.sources.workspace import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, taking the overall quality of their source into account.

    Null and empty texts are dropped as too short. A document without a source is evaluated on its text alone.
    Duplicate rows are counted individually, and are all kept or all dropped.
    """
    return filter_by_quality(docs, host="source")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the row with the lowest id in each group.

    Null ids sort last, and ties and duplicate rows leave exactly one row. Null and empty texts form one group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    Each row is evaluated independently. Null and empty texts are kept, and an empty benchmark drops nothing.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars`` if present. No rows are dropped.

    Overlapping secrets share one mask. A null text stays null and gets a null ``n_chars``.
    """
    masked = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, and assign each chunk a position in a 1024-token sequence.

    A null or empty text becomes a single end-of-text token. Rows with null or duplicate ids are packed separately.
    """
    return place_documents(docs, keep_ids=True)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
