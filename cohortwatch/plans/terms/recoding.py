"""Replace retired terms with their successors in the current dictionary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.operators.graphs import follow_chains
from cohortwatch.operators.skew import skew_aware_join
from cohortwatch.plans.populations import filter_coded_events
from cohortwatch.sources.store import Table
from cohortwatch.sources.workspace import checkpoint

RECODED = Table("ae_records")


def resolve_dictionary(dictionary: DataFrame) -> DataFrame:
    """Follow ``replaced_by`` to resolve each term's ``current_pt``, chain length (``n_steps``) and ``status``.

    The status is ``current``, ``recoded`` or ``broken``. A term is ``broken``, and left unchanged, if its
    replacement chain has a cycle or refers to a term outside the dictionary.
    """
    current = dictionary.where("replaced_by IS NULL")
    chains = follow_chains(
        dictionary.selectExpr("pt AS node", "replaced_by AS target").dropna()
    )
    retired = chains.join(
        current.selectExpr("pt AS end", "true AS sound"), "end", "left"
    ).selectExpr(
        "node AS pt",
        "IF(sound, end, node) AS current_pt",
        "IF(sound, int(steps), NULL) AS n_steps",
        "IF(sound, 'recoded', 'broken') AS status",
    )
    return checkpoint(retired.union(current.selectExpr("pt", "pt", "0", "'current'")))


def recode(records: DataFrame, term_mapping: DataFrame) -> DataFrame:
    """Return all ``records``, with ``pt`` recoded using the mapping from :func:`resolve_dictionary`."""
    replacements = term_mapping.where("status = 'recoded'").select("pt", "current_pt")
    recoded = skew_aware_join(records, replacements, "pt", "left").withColumn(
        "pt", F.coalesce("current_pt", "pt")
    )
    return recoded.select(*records.columns)


def recoding_summary(records: DataFrame, term_mapping: DataFrame) -> DataFrame:
    """Return the recoding result and event count for each term in use. Terms not in the dictionary are ``unknown``."""
    term_counts = (
        filter_coded_events(records)
        .groupBy("pt")
        .count()
        .join(term_mapping, "pt", "left")
    )
    return term_counts.selectExpr(
        "pt",
        "coalesce(current_pt, pt) AS current_pt",
        "n_steps",
        "coalesce(status, 'unknown') AS status",
        "count AS n_events",
    )
