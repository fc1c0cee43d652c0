"""Co-occurrence and clustering of terms reported by the same subjects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.operators.graphs import connected_components
from cohortwatch.operators.pairs import shared_set_counts
from cohortwatch.operators.skew import with_group_totals
from cohortwatch.plans.populations import subject_terms
from cohortwatch.sources.workspace import checkpoint


def cooccurring_terms(records: DataFrame, min_shared: int = 2) -> DataFrame:
    """Return the pairs of terms that co-occur in at least ``min_shared`` subjects.

    ``lift`` is the ratio of the observed count to the count expected under independence, among
    all subjects with a non-null id, including event-free ones.
    """
    n_subjects = records.agg(F.count_distinct("subject_id")).scalar()
    pairs = _term_pairs(records, min_shared).withColumnsRenamed(
        {"a": "pt_a", "b": "pt_b"}
    )
    return pairs.withColumn(
        "lift", F.expr("double(n_both)") * n_subjects / F.expr("double(n_a) * n_b")
    )


def cluster_terms(
    records: DataFrame, min_shared: int = 3, jaccard_denominator: int = 20
) -> DataFrame:
    """Cluster terms into connected components, each labelled by its minimum term, ``cluster_pt``.

    Two terms are linked if they share at least ``min_shared`` subjects and their Jaccard similarity
    is at least ``1 / jaccard_denominator``. Terms without a link are omitted.
    """
    union_size = F.col("n_a") + F.col("n_b") - F.col("n_both")
    edges = checkpoint(
        _term_pairs(records, min_shared)
        .where(F.col("n_both") * jaccard_denominator >= union_size)
        .select("a", "b")
    )
    degrees = (
        edges.selectExpr("explode(array(a, b)) AS node")
        .groupBy("node")
        .agg(F.count("*").alias("n_links"))
    )
    terms = checkpoint(connected_components(edges).join(degrees, "node"))
    terms = with_group_totals(terms, ["component"], cluster_size=F.count("*"))
    return terms.selectExpr(
        "node AS pt", "component AS cluster_pt", "cluster_size", "n_links"
    )


def _term_pairs(records: DataFrame, min_shared: int) -> DataFrame:
    return shared_set_counts(
        subject_terms(records).toDF("set_id", "member"), min_shared
    )
