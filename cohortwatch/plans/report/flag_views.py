"""Additional views of the overview's flags: rule comparison, record-level drill-down and subgroup breakdown."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.cohorts import ALL
from cohortwatch.functions.expressions import sum_columns
from cohortwatch.functions.flags import DEFAULT_FLAGS, Flag
from cohortwatch.operators.crosstab import with_all_margin
from cohortwatch.plans.populations import filter_cohort_members
from cohortwatch.plans.report import counts

# Inclusive lower bound of the older age band, and the subgroup label for unknown sex or age.
OLDER_AGE_THRESHOLD = 65
UNKNOWN = "Unknown"


def compare_rules(
    records: DataFrame, custom_flags: Sequence[Flag] = DEFAULT_FLAGS
) -> DataFrame:
    """Count each cohort's subjects for each of ``custom_flags``, and for the default flag of the same name.

    ``n_default`` is null for a flag that has no default.
    """
    prefixed_flags = [
        replace(flag, name=f"custom_{flag.name}") for flag in custom_flags
    ]
    totals = with_all_margin(
        counts.flag_counts(
            filter_cohort_members(records), flags=[*DEFAULT_FLAGS, *prefixed_flags]
        )
    )
    default_counts = {flag.name: F.col(flag.name) for flag in DEFAULT_FLAGS}
    rows = [
        F.struct(
            F.lit(flag.name).alias("flag"),
            F.col("cohort"),
            default_counts.get(flag.name, F.lit(None).cast("long")).alias("n_default"),
            F.col(prefixed_flag.name).alias("n_custom"),
            F.col("n_subjects").alias("denom"),
        )
        for flag, prefixed_flag in zip(custom_flags, prefixed_flags)
    ]
    return totals.select(F.inline(F.array(*rows)))


def drill_down(records: DataFrame, flags: Sequence[Flag] = DEFAULT_FLAGS) -> DataFrame:
    """Return one row per flag, cohort and flagged subject, with the count and first ``row_id`` of matching records."""
    flag_aggs = [
        F.struct(
            F.lit(flag.name).alias("flag"),
            flag.holds().alias("holds"),
            F.count_if(flag.matches()).alias("n_rows"),
            F.min(F.when(flag.matches(), F.col("row_id"))).alias("first_row_id"),
        )
        for flag in flags
    ]
    subjects = (
        filter_cohort_members(records)
        .groupBy("cohort", "subject_id")
        .agg(F.array(*flag_aggs).alias("evidence"))
    )
    flagged = subjects.select("cohort", "subject_id", F.inline("evidence")).where(
        "holds"
    )
    return flagged.select("flag", "cohort", "subject_id", "n_rows", "first_row_id")


def overview_by_subgroup(
    records: DataFrame, subjects: DataFrame, flags: Sequence[Flag] = DEFAULT_FLAGS
) -> DataFrame:
    """Cube the overview's counts by cohort, sex and age band, labelling subtotals "All"."""
    subject_flags = counts.subject_flags(filter_cohort_members(records), flags=flags)
    subject_flags = subject_flags.join(
        subjects.select("subject_id", "sex", "age"), "subject_id", "left"
    )
    sex, age = F.upper(F.trim("sex")), F.col("age")
    age_band = F.when(age < OLDER_AGE_THRESHOLD, f"<{OLDER_AGE_THRESHOLD}").when(
        age >= OLDER_AGE_THRESHOLD, f"{OLDER_AGE_THRESHOLD}+"
    )
    subject_flags = subject_flags.withColumns(
        {
            "sex": F.when(sex.isin("F", "M"), sex).otherwise(UNKNOWN),
            "age_band": age_band.otherwise(UNKNOWN),
        }
    )
    dimensions = ["cohort", "sex", "age_band"]
    measures = ["n_subjects", *(flag.name for flag in flags)]
    return (
        counts.count_flagged_subjects(subject_flags, dimensions, flags)
        .cube(*dimensions)
        .agg(*sum_columns(measures))
        .fillna(ALL, dimensions)
    )
