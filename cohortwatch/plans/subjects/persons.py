"""Resolve subject ids to persons, since one person may enrol multiple times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.operators.graphs import follow_chains
from cohortwatch.operators.skew import skew_aware_join
from cohortwatch.plans.populations import subject_terms
from cohortwatch.sources.workspace import checkpoint


def link_enrolments(subjects: DataFrame, records: DataFrame) -> DataFrame:
    """Assign each subject a ``person_id``, the minimum id connected by ``prior_subject_id``, and per-person totals.

    Links may branch or form cycles. Links to unknown subjects are ignored.
    """
    edges = subjects.selectExpr(
        "subject_id AS node", "prior_subject_id AS target"
    ).dropna()
    edges = skew_aware_join(
        edges, subjects.selectExpr("subject_id AS target"), "target", "left_semi"
    )
    roots = follow_chains(edges).selectExpr("node AS subject_id", "end")
    enrolments = subjects.join(roots, "subject_id", "left")
    enrolments = checkpoint(
        enrolments.selectExpr(
            "subject_id", "study_id", "coalesce(end, subject_id) AS origin"
        )
    )
    persons = enrolments.groupBy("origin").agg(
        F.min("subject_id").alias("person_id"),
        F.count("*").alias("n_enrolments"),
        F.count_distinct("study_id").alias("n_studies"),
    )
    terms_by_person = skew_aware_join(
        subject_terms(records), enrolments, "subject_id", costly=True
    ).groupBy("origin")
    persons = persons.join(
        terms_by_person.agg(F.count_distinct("pt").alias("n_terms")), "origin", "left"
    ).fillna(0)
    return skew_aware_join(
        enrolments.drop("study_id"), checkpoint(persons), "origin"
    ).drop("origin")
