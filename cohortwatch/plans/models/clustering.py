"""Clustering of subjects by their reported terms."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortwatch.errors import ConvergenceError
from cohortwatch.functions.expressions import alias_columns
from cohortwatch.operators.ordering import number_rows
from cohortwatch.operators.skew import skew_aware_join
from cohortwatch.plans.populations import subject_terms
from cohortwatch.sources.workspace import checkpoint, stage


def assign_safety_clusters(
    records: DataFrame, n_clusters: int = 8, seed: int = 0, max_steps: int = 1000
) -> DataFrame:
    """Assign a 1-based ``cluster_no`` to each subject with an ID and an event, using k-means on :func:`build_term_vectors`.

    Raises ``ConvergenceError`` if the centroids do not converge within ``max_steps`` iterations.
    """
    term_vectors = checkpoint(build_term_vectors(records))
    if term_vectors.isEmpty():
        return term_vectors.select(
            "subject_id", "n_terms", F.lit(1).alias("cluster_no")
        )
    model = KMeans(
        k=n_clusters, seed=seed, maxIter=max_steps + 1, tol=1e-3, solver="row"
    ).fit(term_vectors)
    if model.summary.numIter > max_steps:
        raise ConvergenceError(f"The clusters did not settle within {max_steps} steps.")
    return model.transform(term_vectors).selectExpr(
        "subject_id", "n_terms", "prediction + 1 AS cluster_no"
    )


def build_term_vectors(records: DataFrame) -> DataFrame:
    """Return each subject's ``n_terms`` and ``features``, a sparse multi-hot vector with one dimension per term.

    Vectors are L2-normalized, so they reflect which distinct terms a subject had rather than how many.
    """
    subject_term_pairs = stage(subject_terms(records))
    vocabulary = number_rows(
        checkpoint(subject_term_pairs.select("pt").distinct()), ["pt"]
    ).selectExpr("pt", "int(row_no - 1) AS index")
    subjects = skew_aware_join(subject_term_pairs, vocabulary, "pt").groupBy(
        "subject_id"
    )
    subjects = subjects.agg(
        F.count("*").alias("n_terms"),
        F.sort_array(F.collect_list("index")).alias("indices"),
    )
    values = F.array_repeat(1 / F.sqrt("n_terms"), F.size("indices"))
    features = _sparse_vector(vocabulary.count(), F.col("indices"), values)
    return subjects.select("subject_id", "n_terms", features.alias("features"))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column. Spark has no built-in function for this, and a JSON round trip stays in the JVM."""
    fields = F.struct(
        *alias_columns(
            {
                "type": F.lit(0),
                "size": F.lit(size),
                "indices": indices,
                "values": values,
            }
        )
    )
    return F.from_json(
        F.to_json(F.struct(fields.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]
