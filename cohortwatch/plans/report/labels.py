"""Resolve cohort labels and validate that they identify cohorts uniquely."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.functions.cohorts import ALL
from cohortwatch.plans.report.counts import cohort_sizes


def label_uses(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count records (``n_records``) per ``cohort`` and ``label`` pair, including nulls."""
    return records.groupBy(*by, "cohort", "label").agg(F.count("*").alias("n_records"))


def cohort_labels(label_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select one label per cohort from the output of :func:`label_uses`, taking the minimum if there are several."""
    return label_counts.groupBy(*by, "cohort").agg(F.min("label").alias("label"))


def find_label_faults(
    label_counts: DataFrame, by: Sequence[str] = (), ignore_case: bool = False
) -> DataFrame:
    """Return one row per ``fault`` in the output of :func:`label_uses`, with its ``n_records`` and a ``message``.

    * ``unusable``: a key or label is null, or is "All", which is reserved for the total.
    * ``key_conflict``: one key has several labels.
    * ``label_conflict``: one label has several keys. Labels are case-sensitive unless ``ignore_case`` is set.
    """
    is_usable = f"cohort <> '{ALL}' AND label <> '{ALL}'"
    pair_description = "concat('key ', coalesce(quote(cohort), 'null'), ' with label ', coalesce(quote(label), 'null'))"
    label_expr = "lower(label)" if ignore_case else "label"
    checks = label_counts.selectExpr(
        *by,
        "n_records",
        f"""inline(IF({is_usable},
            array(struct('key_conflict' AS fault, cohort AS name, label AS partner),
                  struct('label_conflict' AS fault, {label_expr} AS name, cohort AS partner)),
            array(struct('unusable' AS fault, {pair_description} AS name, '' AS partner))))""",
    )
    candidates = checks.groupBy(*by, "fault", "name").agg(
        F.sum("n_records").alias("n_records"),
        F.min("partner").alias("one"),
        F.max("partner").alias("other"),
    )
    examples = "', such as ', quote(one), ' and ', quote(other)"
    message = f"""CASE fault
        WHEN 'key_conflict' THEN concat('cohort key ', quote(name), ' has several labels', {examples})
        WHEN 'label_conflict' THEN concat('cohort label ', quote(name), ' has several keys', {examples})
        ELSE concat('cohort ', name, ' cannot head a column')
        END AS message"""
    return candidates.where("fault = 'unusable' OR one <> other").selectExpr(
        *by, "fault", "n_records", message
    )


def cohort_lookup(records: DataFrame, by: Sequence[str]) -> DataFrame:
    """List each group's cohorts, including the null cohort, with label, ``col_no``, both denominators and ``is_valid``.

    A cohort is valid if it has a non-null key and exactly one label, which is unique within its group.
    """
    is_shared = F.count("*").over(Window.partitionBy(*by, "label")) > 1
    labels = (
        label_uses(records, by)
        .withColumn("shared", is_shared)
        .groupBy(*by, F.struct("cohort").alias("key"))
    )
    labels = labels.agg(
        F.min("label").alias("label"),
        F.expr(
            "count(*) = 1 AND bool_and(cohort IS NOT NULL AND label IS NOT NULL AND NOT shared) AS is_valid"
        ),
    )
    cohorts = (
        cohort_sizes(records, by)
        .withColumn("key", F.struct("cohort"))
        .join(labels, [*by, "key"])
    )
    col_no = F.row_number().over(
        Window.partitionBy(*by).orderBy(F.asc_nulls_last("cohort"))
    )
    return cohorts.select(
        *by,
        "cohort",
        "label",
        col_no.alias("col_no"),
        "n_subjects",
        "n_events",
        "is_valid",
    )
