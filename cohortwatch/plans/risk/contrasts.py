"""Compare each term's risk between treatment and placebo."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.cohorts import PLACEBO_KEY, count_subjects, is_placebo
from cohortwatch.functions.statistics import hypergeometric_tail
from cohortwatch.operators.crosstab import CohortColumns, Crosstab
from cohortwatch.operators.ordering import number_rows, running_min, with_running_values
from cohortwatch.operators.skew import skew_aware_join, ensure_parallelism
from cohortwatch.plans.populations import (
    filter_dosed,
    filter_cohort_members,
    subject_terms,
)
from cohortwatch.plans.report.counts import MIN_SUBJECTS, common_term_counts
from cohortwatch.sources.workspace import checkpoint

Z_95 = 1.96
MIN_P_VALUE = 1e-100


def compare_with_placebo(records: DataFrame) -> DataFrame:
    """Compare each dose cohort with pooled placebo for each common term. Returns no rows if there is no placebo.

    ``half_width`` is the half-width of the 95% Wald confidence interval for ``risk_difference``.
    ``risk_ratio`` is null where no placebo subject had the term.
    """
    pooled_records = filter_cohort_members(records)
    is_placebo_cohort = F.col("cohort") == PLACEBO_KEY
    columns = CohortColumns(
        pooled_records.groupBy("cohort").agg(count_subjects().alias("denom"))
    )
    counts = common_term_counts(pooled_records).withColumnRenamed("n_subjects", "n")
    crosstab = Crosstab.of(
        counts,
        columns,
        ["pt"],
        ["n"],
        placebo_n=F.sum(F.when(is_placebo_cohort, F.col("n")).otherwise(0)),
    )
    placebo_denom = columns.cohorts.where(is_placebo_cohort).select("denom").scalar()
    cells = crosstab.cells(margin=False).withColumn("placebo_denom", placebo_denom)
    risk = F.col("n") / F.col("denom")
    placebo_risk = F.col("placebo_n") / F.col("placebo_denom")
    variance = risk * (1 - risk) / F.col("denom") + placebo_risk * (
        1 - placebo_risk
    ) / F.col("placebo_denom")
    return cells.where(~is_placebo_cohort & F.isnotnull("placebo_denom")).select(
        *("pt", "cohort", "n", "denom", "placebo_n", "placebo_denom"),
        (risk - placebo_risk).alias("risk_difference"),
        (Z_95 * F.sqrt(variance)).alias("half_width"),
        F.try_divide(risk, placebo_risk).alias("risk_ratio"),
    )


def study_strata(subjects: DataFrame, records: DataFrame) -> DataFrame:
    """Build a 2x2 contingency table per term for each study that dosed both active and placebo subjects.

    ``n_active`` and ``n_placebo`` count subjects with the term; ``all_active`` and ``all_placebo`` are the arm sizes.
    A study has no row for a term that none of its dosed subjects had.
    """
    arms = _assign_arms(subjects)
    arm_sizes = (
        arms.groupBy("study_id")
        .agg(*_counts_by_arm("all"))
        .where("all_active > 0 AND all_placebo > 0")
    )
    affected = skew_aware_join(subject_terms(records), arms, "subject_id", costly=True)
    affected = affected.groupBy("study_id", "pt").agg(*_counts_by_arm("n"))
    return skew_aware_join(affected, checkpoint(arm_sizes), "study_id", costly=True)


def adjusted_risk_ratios(
    subjects: DataFrame, records: DataFrame, studies: DataFrame
) -> DataFrame:
    """Compute the Mantel-Haenszel risk ratio per compound and common term, stratified by study.

    Stratification prevents differences between studies from confounding the treatment effect.
    """
    strata = skew_aware_join(
        study_strata(subjects, records),
        studies.select("study_id", "compound"),
        "study_id",
        costly=True,
    )
    stratum_size = F.col("all_active") + F.col("all_placebo")
    weighted_active = F.sum(F.col("n_active") * (F.col("all_placebo") / stratum_size))
    weighted_placebo = F.sum(F.col("n_placebo") * (F.col("all_active") / stratum_size))
    pooled = strata.groupBy("compound", "pt").agg(
        F.count("*").alias("n_studies"),
        F.sum("n_active").alias("n_active"),
        F.sum("n_placebo").alias("n_placebo"),
        F.try_divide(weighted_active, weighted_placebo).alias("risk_ratio"),
    )
    return pooled.where(F.col("n_active") + F.col("n_placebo") >= MIN_SUBJECTS)


def fisher_exact_tests(subjects: DataFrame, records: DataFrame) -> DataFrame:
    """Run a one-sided Fisher's exact test per common term for excess risk in the active arm."""
    arms = _assign_arms(subjects)
    all_active, all_placebo = arms.agg(*_counts_by_arm("all")).first()
    term_counts = (
        skew_aware_join(subject_terms(records), arms, "subject_id", costly=True)
        .groupBy("pt")
        .agg(*_counts_by_arm("n"))
    )
    term_counts = ensure_parallelism(
        checkpoint(
            term_counts.where(F.col("n_active") + F.col("n_placebo") >= MIN_SUBJECTS)
        ),
        "pt",
    )
    p_value = hypergeometric_tail(
        F.col("n_active"), F.col("n_placebo"), F.lit(all_active), F.lit(all_placebo)
    )
    return with_q_values(
        term_counts.withColumn("p_value", F.greatest(p_value, F.lit(MIN_P_VALUE))), "pt"
    )


def with_q_values(test_results: DataFrame, key_col: str) -> DataFrame:
    """Add ``q_value``, the ``p_value`` after Benjamini-Hochberg false discovery rate adjustment."""
    ranked = number_rows(checkpoint(test_results), ["p_value", key_col], name="rank")
    scaled_p_value = F.col("p_value") * (F.lit(ranked.count()) / F.col("rank"))
    return with_running_values(
        ranked, [F.desc("rank")], q_value=running_min(scaled_p_value)
    ).drop("rank")


def _assign_arms(subjects: DataFrame) -> DataFrame:
    """Return dosed subjects with a ``placebo`` flag. Subjects not known to be on placebo count as active."""
    return filter_dosed(subjects).select(
        "subject_id", "study_id", is_placebo().alias("placebo")
    )


def _counts_by_arm(prefix: str) -> list[Column]:
    return [
        F.count_if(~F.col("placebo")).alias(f"{prefix}_active"),
        F.count_if("placebo").alias(f"{prefix}_placebo"),
    ]
