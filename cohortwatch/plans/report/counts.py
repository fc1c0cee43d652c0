"""Report aggregations over placebo-pooled records, computed separately for each ``group_keys`` group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.functions.cohorts import count_subjects
from cohortwatch.functions.expressions import sum_columns
from cohortwatch.functions.flags import DEFAULT_FLAGS, Flag
from cohortwatch.operators.skew import (
    split_and_repartition_groups,
    fits_broadcast_by_stats,
    skew_aware_join,
)
from cohortwatch.plans.populations import filter_coded_events
from cohortwatch.sources.workspace import checkpoint

# Minimum number of subjects for a term to count as common and appear in tables 2 and 3.
MIN_SUBJECTS = 2


def subject_and_event_aggregates() -> list[Column]:
    """Return aggregate expressions for ``n_subjects`` (distinct) and ``n_events`` (including repeats)."""
    return [count_subjects().alias("n_subjects"), F.count("pt").alias("n_events")]


def cohort_sizes(records: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Compute each cohort's denominators: total subjects, including event-free ones, and total events."""
    return records.groupBy(*group_keys, "cohort").agg(*subject_and_event_aggregates())


def subject_flags(
    records: DataFrame,
    group_keys: Sequence[str] = (),
    flags: Sequence[Flag] = DEFAULT_FLAGS,
) -> DataFrame:
    """Evaluate each flag and count ``n_events`` per subject and cohort."""
    flag_columns = [flag.holds().alias(flag.name) for flag in flags]
    return records.groupBy(*group_keys, "subject_id", "cohort").agg(
        F.count("pt").alias("n_events"), *flag_columns
    )


def count_flagged_subjects(
    subjects: DataFrame,
    group_keys: Sequence[str],
    flags: Sequence[Flag] = DEFAULT_FLAGS,
) -> DataFrame:
    """Aggregate :func:`subject_flags` output into each group's ``n_subjects``, ``n_events`` and subjects per flag."""
    flag_aggregates = [F.count_if(flag.name).alias(flag.name) for flag in flags]
    return subjects.groupBy(*group_keys).agg(
        F.count("*").alias("n_subjects"),
        F.sum("n_events").alias("n_events"),
        *flag_aggregates
    )


def flag_counts(
    records: DataFrame,
    group_keys: Sequence[str] = (),
    flags: Sequence[Flag] = DEFAULT_FLAGS,
) -> DataFrame:
    """Return the :func:`cohort_sizes` counts plus one column per flag with the number of flagged subjects."""
    return count_flagged_subjects(
        subject_flags(records, group_keys, flags), [*group_keys, "cohort"], flags
    )


def compute_report_counts(
    records: DataFrame,
    group_keys: Sequence[str],
    flags: Sequence[Flag],
    with_terms: bool,
) -> DataFrame:
    """Compute all counts for tables 1 to 3 with one shuffle of the records. ``kind`` gives each row's grain:

    * ``label``: ``n_records`` per cohort and label, including nulls.
    * ``cohort``: :func:`flag_counts` per cohort.
    * ``term``: ``n_subjects``, ``n_events`` and ``least_subject`` per term and cohort, if ``with_terms`` is set.
    """
    cohort_keys = [*group_keys, "cohort"]
    term_keys = ["pt"] if with_terms else []
    kinds = F.lit(["label", "cohort", "term"] if with_terms else ["label", "cohort"])
    key_exprs = {
        "label": F.expr("IF(_kind = 'label', label, NULL)"),
        "pt": F.expr("IF(_kind = 'term', pt, NULL)"),
    }
    flag_columns = [flag.holds().alias(flag.name) for flag in flags]

    def aggregate_by_subject(df: DataFrame) -> DataFrame:
        kind_keys = (key_exprs[name].alias(name) for name in ("label", *term_keys))
        grouped = df.withColumn("_kind", F.explode(kinds)).groupBy(
            *cohort_keys, "subject_id", "_kind", *kind_keys
        )
        counts = grouped.agg(
            F.count("*").alias("n_records"),
            F.count("pt").alias("n_events"),
            *flag_columns
        )
        return counts.withColumnRenamed("_kind", "kind")

    # Few records share a subject and term, so a task holds an aggregation buffer for nearly every input record.
    non_skewed, skewed = records, None
    if not fits_broadcast_by_stats(records):
        non_skewed, skewed = split_and_repartition_groups(
            records, ["subject_id"], records.count()
        )
    by_subject = (
        aggregate_by_subject(non_skewed)
        if skewed is None
        else aggregate_by_subject(non_skewed).union(aggregate_by_subject(skewed))
    )
    aggregates = [
        F.count("*").alias("n_subjects"),
        *sum_columns(["n_records", "n_events"]),
    ]
    aggregates += [F.count_if(flag.name).alias(flag.name) for flag in flags]
    if with_terms:
        aggregates.append(F.min("subject_id").alias("least_subject"))
    return by_subject.groupBy(*cohort_keys, "label", *term_keys, "kind").agg(
        *aggregates
    )


def term_subject_counts(
    records: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Count distinct subjects per term. Unlike in "All", a subject in two cohorts counts once."""
    return (
        filter_coded_events(records)
        .groupBy(*group_keys, "pt")
        .agg(count_subjects().alias("n_subjects"))
    )


def common_terms(
    records: DataFrame, group_keys: Sequence[str] = (), min_subjects: int = MIN_SUBJECTS
) -> DataFrame:
    return term_subject_counts(records, group_keys).where(
        F.col("n_subjects") >= min_subjects
    )


def common_term_events(
    records: DataFrame, min_subjects: int = MIN_SUBJECTS
) -> DataFrame:
    """Return events with a common term, adding that term's ``n_subjects``."""
    return skew_aware_join(
        filter_coded_events(records),
        checkpoint(common_terms(records, (), min_subjects)),
        "pt",
    )


def common_term_counts(
    records: DataFrame, group_keys: Sequence[str] = (), min_subjects: int = MIN_SUBJECTS
) -> DataFrame:
    """Compute ``n_subjects`` and ``n_events`` for each common term and each cohort in which it occurs."""
    grouped = filter_coded_events(records).groupBy(*group_keys, "pt", "cohort")
    if min_subjects != 2:
        return grouped.agg(*subject_and_event_aggregates()).join(
            common_terms(records, group_keys, min_subjects),
            [*group_keys, "pt"],
            "left_semi",
        )
    by_subject = (
        filter_coded_events(records)
        .groupBy(*group_keys, "pt", "cohort", "subject_id")
        .count()
    )
    counts = by_subject.groupBy(*group_keys, "pt", "cohort").agg(
        F.count("*").alias("n_subjects"),
        F.sum("count").alias("n_events"),
        F.min("subject_id").alias("least_subject"),
    )
    return filter_multi_subject_terms(counts, group_keys)


def filter_multi_subject_terms(
    counts: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Keep terms with at least two subjects, given ``n_subjects`` and ``least_subject`` per cohort.

    A term qualifies if one cohort has multiple subjects, or two cohorts have different minimum subject ids.
    This avoids a second distinct count, which would shuffle nearly all the events again.
    """
    term_window = Window.partitionBy(*group_keys, "pt")
    min_subject = F.struct("least_subject")
    is_common = (F.max("n_subjects").over(term_window) > 1) | (
        F.min(min_subject).over(term_window) != F.max(min_subject).over(term_window)
    )
    return (
        counts.withColumn("_common", is_common)
        .where("_common")
        .drop("_common", "least_subject")
    )
