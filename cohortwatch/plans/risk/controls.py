"""Matched external controls for studies without a placebo arm, drawn from other studies of the same compound."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.cohorts import is_placebo
from cohortwatch.functions.expressions import finite_or_null, alias_columns, sum_columns
from cohortwatch.functions.subjects import normalized_sex
from cohortwatch.operators.neighbours import nearest_join
from cohortwatch.operators.skew import skew_aware_join
from cohortwatch.plans.populations import subject_terms, with_compound
from cohortwatch.sources.store import Table
from cohortwatch.sources.workspace import checkpoint, stage

PAIRS = Table("pairs")
UNMATCHED = Table("unmatched")

# Fields required of both treated subjects and controls, mapped to the exclusion reason reported when missing.
_REQUIRED_FIELD_REASONS = {
    "compound": "unknown study",
    "first_dose_date": "not dosed",
    "sex": "no sex",
    "age": "no age",
    "weight_kg": "no weight",
}
_NO_CANDIDATE_REASON = "no placebo subject of this compound and sex"


def match_controls(subjects: DataFrame, studies: DataFrame) -> dict[Table, DataFrame]:
    """Match controls for studies without placebo, returning ``PAIRS`` and ``UNMATCHED`` subjects with a ``reason``.

    The control is the nearest placebo subject of the same compound and sex by Manhattan ``distance`` over age (years)
    and weight (kg). Matching is with replacement and has no caliper. Ties are broken by the lowest subject ID.
    """
    compounds = studies.select("study_id", "compound")
    study_designs = subjects.groupBy("study_id").agg(
        F.bool_or(is_placebo()).alias("is_controlled")
    )
    candidates = skew_aware_join(
        subjects,
        checkpoint(study_designs.join(compounds, "study_id", "left")),
        "study_id",
    )
    candidates = candidates.where(is_placebo() | ~F.col("is_controlled"))
    candidates = candidates.withColumns(
        {"sex": normalized_sex(), "weight_kg": finite_or_null("weight_kg")}
    )
    exclusion_reason = F.coalesce(
        *(
            F.when(F.isnull(name), reason)
            for name, reason in _REQUIRED_FIELD_REASONS.items()
        )
    ).alias("lack")
    candidates = stage(
        candidates.select(
            "study_id",
            "subject_id",
            "is_controlled",
            *_REQUIRED_FIELD_REASONS,
            exclusion_reason
        )
    )

    treated = candidates.where("NOT is_controlled")
    placebo = candidates.where("is_controlled AND lack IS NULL")
    eligible = treated.where("lack IS NULL")
    matches = nearest_join(
        eligible,
        placebo,
        by=["compound", "sex"],
        on=["age", "weight_kg"],
        label="subject_id",
    )
    matches = stage(
        matches.selectExpr(
            "study_id", "subject_id", "nearest.label AS control_id", "nearest.distance"
        )
    )
    excluded = treated.where("lack IS NOT NULL").selectExpr(
        "study_id", "subject_id", "lack AS reason"
    )
    unmatched = matches.where("control_id IS NULL").select(
        "study_id", "subject_id", F.lit(_NO_CANDIDATE_REASON)
    )
    return {
        PAIRS: matches.where("control_id IS NOT NULL"),
        UNMATCHED: excluded.union(unmatched),
    }


def compare_terms(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Count, per study and term, the pairs whose subject (``n_treated``) or control (``n_control``) had the term."""
    members = pairs.selectExpr(
        "study_id",
        "stack(2, subject_id, 1, 0, control_id, 0, 1) AS (who, n_treated, n_control)",
    )
    count_aggs = sum_columns(["n_treated", "n_control"])
    # Pre-aggregate so that a control is joined to its terms once per study, regardless of how many pairs it is in.
    pair_counts = checkpoint(
        members.groupBy("study_id", F.col("who").alias("subject_id")).agg(*count_aggs)
    )
    term_records = records.select("row_id", "subject_id", "pt")
    matched_records = skew_aware_join(
        term_records,
        pair_counts.select("subject_id").distinct(),
        "subject_id",
        "left_semi",
    )
    term_counts = (
        skew_aware_join(
            subject_terms(matched_records), pair_counts, "subject_id", costly=True
        )
        .groupBy("study_id", "pt")
        .agg(*count_aggs)
    )
    study_totals = checkpoint(
        pair_counts.groupBy("study_id").agg(F.sum("n_treated").alias("n_pairs"))
    )
    return skew_aware_join(term_counts, study_totals, "study_id", costly=True).select(
        "study_id", "pt", "n_pairs", "n_treated", "n_control"
    )


def risk_differences(
    pairs: DataFrame, studies: DataFrame, records: DataFrame
) -> DataFrame:
    """Compute the risk difference between matched subjects and their controls, per compound and term.

    Pairs that share a control are not independent, even across studies. ``std_error`` is therefore clustered on the
    ``n_sets`` matched sets (a control and all subjects matched to it), and is null if there is only one set.
    Sets in which nobody had the term contribute only their sizes, which avoids a cross join of sets and terms.
    """
    pairs = checkpoint(
        with_compound(pairs, studies).select("compound", "control_id", "subject_id")
    )
    matched_sets = checkpoint(
        pairs.groupBy("compound", "control_id").agg(F.count("*").alias("size"))
    )
    controls = matched_sets.selectExpr(
        "control_id", "control_id AS subject_id", "0L AS n_treated", "size AS n_control"
    )
    members = controls.union(pairs.selectExpr("control_id", "subject_id", "1L", "0L"))
    matched_records = skew_aware_join(
        records.select("row_id", "subject_id", "pt"),
        members.select("subject_id"),
        "subject_id",
    )
    count_aggs = sum_columns(["n_treated", "n_control"])
    affected = skew_aware_join(
        subject_terms(matched_records), members, "subject_id", costly=True
    )
    affected = skew_aware_join(
        affected.groupBy("control_id", "pt").agg(*count_aggs),
        matched_sets,
        "control_id",
        costly=True,
    )

    excess = (F.col("n_treated") - F.col("n_control")).cast("double")
    set_size = F.col("size").cast("double")
    moment_aggs = {
        "excess_squares": F.sum(excess * excess),
        "products": F.sum(excess * set_size),
    }
    compound_aggs = {
        "n_pairs": F.sum("size"),
        "n_sets": F.count("*"),
        "size_squares": F.sum(set_size * set_size),
    }
    term_stats = affected.groupBy("compound", "pt").agg(
        *count_aggs, *alias_columns(moment_aggs)
    )
    term_stats = skew_aware_join(
        term_stats,
        checkpoint(matched_sets.groupBy("compound").agg(*alias_columns(compound_aggs))),
        "compound",
        costly=True,
    )
    # Sum of (n * set excess - set size * total excess) ** 2. All terms are integer-valued, so they cancel exactly.
    n = F.col("n_pairs").cast("double")
    n_sets = F.col("n_sets")
    sum_of_squares = (
        n * n * F.col("excess_squares")
        - 2 * n * excess * F.col("products")
        + excess**2 * F.col("size_squares")
    )
    std_error = F.sqrt(
        F.greatest(sum_of_squares, F.lit(0.0)) * F.try_divide(n_sets, n_sets - 1)
    ) / (n * n)
    estimates = {"risk_difference": excess / n, "std_error": std_error}
    return term_stats.select(
        "compound",
        "pt",
        "n_pairs",
        "n_sets",
        "n_treated",
        "n_control",
        *alias_columns(estimates)
    )


def summarize_balance(
    pairs: DataFrame, unmatched: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Summarize match quality and covariate balance for each study without a placebo arm.

    ``effective_controls`` is Kish's effective sample size: the number of distinct controls that would give as precise
    a mean as the reused ones. ``age_difference`` and ``weight_difference`` are standardized mean differences (treated
    minus control, in pooled standard deviations), null if neither group varies. Studies without pairs have only counts.
    """

    def standardized_mean_difference(col_name: str) -> Column:
        treated, control = (
            F.col(arm)[col_name].cast("double") for arm in ("treated", "control")
        )
        return F.try_divide(
            F.avg(treated - control),
            F.sqrt((F.var_pop(treated) + F.var_pop(control)) / 2),
        )

    covariates = subjects.select("subject_id", F.struct("age", "weight_kg"))
    enriched_pairs = skew_aware_join(
        pairs, covariates.toDF("control_id", "control"), "control_id"
    )
    enriched_pairs = enriched_pairs.join(
        covariates.toDF("subject_id", "treated"), "subject_id"
    )
    count_aggs = {
        "n_pairs": F.count("control_id"),
        "n_unmatched": F.count_if(F.isnull("control_id")),
    }
    balance_aggs = {
        "mean_distance": F.avg("distance"),
        "max_distance": F.max("distance"),
        "age_difference": standardized_mean_difference("age"),
        "weight_difference": standardized_mean_difference("weight_kg"),
    }
    all_treated = enriched_pairs.unionByName(
        unmatched.select("study_id"), allowMissingColumns=True
    )
    study_stats = all_treated.groupBy("study_id").agg(
        *alias_columns(count_aggs | balance_aggs)
    )
    reuse_aggs = {
        "n_controls": F.count("*"),
        "effective_controls": F.sum("count") ** 2 / F.sum(F.col("count") ** 2),
    }
    reuse_stats = (
        pairs.groupBy("study_id", "control_id")
        .count()
        .groupBy("study_id")
        .agg(*alias_columns(reuse_aggs))
    )
    return (
        study_stats.join(reuse_stats, "study_id", "left")
        .fillna(0, list(reuse_aggs))
        .select("study_id", *count_aggs, *reuse_aggs, *balance_aggs)
    )
