"""A hierarchical empirical-Bayes model of the treatment effect on the odds of each term.

A term's study-level log odds ratio is normally distributed around the term-level effect, the term-level
effect around its organ class's effect, and the class-level effect around zero::

    study ~ N(term, study_variance)    term ~ N(class, term_variance)    class ~ N(0, class_variance)

Rare terms therefore shrink towards their class mean, while frequent terms shrink little. Each study is
summarized by Peto's score and information, which need no correction for zero cells. The first variance
is the DerSimonian-Laird estimate pooled over terms, and the other two maximise the marginal
likelihood by grid search. Every step is an aggregation, with no sampling or iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.expressions import nested_literal, sum_columns
from cohortwatch.functions.statistics import normal_cdf
from cohortwatch.operators.skew import skew_aware_join
from cohortwatch.plans.incidence.by_cohort import UNCLASSIFIED
from cohortwatch.plans.populations import filter_coded_events
from cohortwatch.plans.risk.contrasts import Z_95, study_strata
from cohortwatch.sources.workspace import checkpoint

# Candidate variances: standard deviations from 0.02 to about 2.5, increasing by 25% at each step.
VARIANCE_GRID = [(0.02 * 1.25**step) ** 2 for step in range(23)]


def estimate_treatment_signals(
    subjects: DataFrame, records: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Estimate the posterior ``odds_ratio``, its 95% interval and ``probability_raised`` for each term in ``records``.

    ``n_studies``, ``n_active`` and ``n_placebo`` describe the term's own data, from studies with
    both arms. A term with no such data falls back to its organ class's estimate.
    """
    terms = (
        filter_coded_events(records)
        .select("pt")
        .distinct()
        .join(dictionary.select("pt", "organ_class"), "pt", "left")
    )
    terms = terms.join(_term_evidence(study_strata(subjects, records)), "pt", "left")
    terms = checkpoint(terms.fillna(0).fillna(UNCLASSIFIED, ["organ_class"]))
    term_variance, class_variance = _estimate_variance_components(terms)

    classes = terms.groupBy("organ_class").agg(*_pooled_evidence(F.lit(term_variance)))
    class_posterior_var = 1 / (F.col("information") + 1 / class_variance)
    classes = classes.select(
        "organ_class",
        (F.col("score") * class_posterior_var).alias("class_mean"),
        class_posterior_var.alias("class_spread"),
    )

    shrinkage = 1 / (1 + term_variance * F.col("information"))
    mean = shrinkage * (F.col("class_mean") + term_variance * F.col("score"))
    std_dev = F.sqrt(
        shrinkage * term_variance + shrinkage * shrinkage * F.col("class_spread")
    )
    return skew_aware_join(terms, checkpoint(classes), "organ_class").select(
        *("pt", "organ_class", "n_studies", "n_active", "n_placebo"),
        F.exp("class_mean").alias("class_odds_ratio"),
        F.exp(mean).alias("odds_ratio"),
        F.exp(mean - Z_95 * std_dev).alias("odds_ratio_low"),
        F.exp(mean + Z_95 * std_dev).alias("odds_ratio_high"),
        normal_cdf(mean / std_dev).alias("probability_raised"),
    )


def _pooled_evidence(variance: Column) -> list[Column]:
    """Return aggregates that pool ``score`` and ``information`` up one level, given the random-effect ``variance``."""
    inflation = 1 + variance * F.col("information")
    return [
        F.sum(F.col(name) / inflation).alias(name) for name in ("score", "information")
    ]


def _term_evidence(strata: DataFrame) -> DataFrame:
    n_affected = F.col("n_active") + F.col("n_placebo")
    n_total = F.col("all_active") + F.col("all_placebo")
    active_fraction = F.col("all_active") / n_total
    score = F.col("n_active") - n_affected * active_fraction
    information = (
        n_affected
        * active_fraction
        * (1 - active_fraction)
        * (n_total - n_affected)
        / (n_total - 1)
    )
    strata = strata.withColumns({"score": score, "information": information})
    strata = checkpoint(
        strata.select("pt", "n_active", "n_placebo", "score", "information")
    )
    evidence = _pooled_evidence(F.lit(_between_study_variance(strata)))
    return strata.groupBy("pt").agg(
        F.count("*").alias("n_studies"),
        *sum_columns(["n_active", "n_placebo"]),
        *evidence,
    )


def _between_study_variance(strata: DataFrame) -> float:
    """Return the DerSimonian-Laird estimate of between-study variance, pooled over terms."""
    terms = strata.where("information > 0").groupBy("pt")
    terms = terms.agg(
        F.expr(
            "sum(score * score / information) - pow(sum(score), 2) / sum(information) - count(*) + 1 AS excess"
        ),
        F.expr(
            "sum(information) - sum(information * information) / sum(information) AS scale"
        ),
        F.expr("count(*) AS n_studies"),
    )
    variance = (
        terms.where("n_studies > 1")
        .selectExpr("try_divide(sum(excess), sum(scale))")
        .first()[0]
    )
    return max(variance or 0.0, 0.0)


def _estimate_variance_components(terms: DataFrame) -> tuple[float, float]:
    """Grid-search for the between-term and between-class variances that maximise the marginal likelihood."""

    def log_likelihood(variance: Column) -> Column:
        inflation = 1 + variance * F.col("information")
        return (
            F.sum(
                variance * F.col("score") * F.col("score") / inflation
                - F.log(inflation)
            )
            / 2
        )

    grid_value = F.explode(nested_literal(VARIANCE_GRID, "array<double>"))
    term_variance = F.col("term_variance")
    class_variance = F.col("class_variance")
    classes = terms.withColumn("term_variance", grid_value).groupBy(
        "organ_class", term_variance
    )
    classes = classes.agg(
        *_pooled_evidence(term_variance),
        log_likelihood(term_variance).alias("of_terms"),
    )
    candidates = classes.withColumn("class_variance", grid_value).groupBy(
        term_variance, class_variance
    )
    candidates = candidates.agg(
        (F.sum("of_terms") + log_likelihood(class_variance)).alias("likelihood")
    )
    best = candidates.orderBy(
        F.desc("likelihood"), term_variance, class_variance
    ).first()
    return (
        (best.term_variance, best.class_variance)
        if best
        else (VARIANCE_GRID[0], VARIANCE_GRID[0])
    )
