"""Stratified Cox proportional-hazards regression for many models at once.

Each iteration weights subjects by the current coefficients and pre-aggregates the weights by stratum and day before
any shuffle. Cumulative sums over those days give the risk-set totals, which are all that a Newton step needs. No task
holds all subjects of a model or a large stratum, only the stratum's daily totals. See Cox (1972) and Breslow (1974).
"""

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement, product

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cohortwatch.errors import ConvergenceError
from cohortwatch.functions.expressions import alias_columns
from cohortwatch.operators.asof import asof_join
from cohortwatch.operators.concordance import concordance_index
from cohortwatch.operators.skew import split_and_repartition_groups, skew_aware_join
from cohortwatch.plans.risk import cox_steps
from cohortwatch.sources.workspace import checkpoint

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(cox_steps)

_FIT_SCHEMA = "beta array<double>, step array<double>, floor array<double>, errors array<double>, best double, state string"
_DRIFTS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["drift", "chi_square", "p_value"], pa.float64()))
)

# Scale weights by the nearest power of exp(_LOG_HAZARD_BAND_WIDTH) so that outliers cannot overflow or underflow a sum.
_LOG_HAZARD_BAND_WIDTH = 200

# Sentinel held-out fold for the fit that uses all strata.
_NO_FOLD = -1


def fit_cox_models(
    subjects: DataFrame,
    model: str,
    stratum: str,
    covariates: Sequence[str],
    min_failed: int = 1,
    max_steps: int = 200,
) -> DataFrame:
    """Fit a Cox model per value of ``model`` with at least ``min_failed`` failures, using Breslow's method for ties.

    A subject is at risk through ``day``, when they either ``failed`` or were censored. No column may be null. Returns
    ``n_subjects``, ``n_failed``, the ``coefficient`` and its ``std_error`` (from the observed information) per model
    and ``factor``. The last two are null if the likelihood has no unique finite maximum. Raises ``ConvergenceError``
    if any model is still unresolved after ``max_steps`` iterations.
    """
    indices = range(len(covariates))
    grouped_subjects = _group_identical_subjects(subjects, model, stratum, covariates)

    zeros_sql = f"array_repeat(0D, {len(indices)})"
    initial_fit = F.expr(
        f"struct({zeros_sql}, {zeros_sql}, NULL, NULL, NULL, '{cox_steps.SEARCHING}')"
    ).cast(f"struct<{_FIT_SCHEMA}>")
    fits = grouped_subjects.groupBy("model").agg(
        F.sum("n").alias("n_subjects"),
        F.sum("d").alias("n_failed"),
        initial_fit.alias("fit"),
    )
    active = checkpoint(fits.where(F.col("n_failed") >= max(min_failed, 1)))
    finished = active.limit(0)
    is_searching = F.col("fit.state") == cox_steps.SEARCHING

    @F.arrow_udf(_FIT_SCHEMA)
    def apply_newton_step(fit: pa.Array, totals: pa.Array) -> pa.Array:
        return pa.array(
            list(map(cox_steps.step, fit.to_pylist(), totals.to_pylist())), fit.type
        )

    for n_steps in range(max_steps + 1):
        if (unfinished := active.select("model").first()) is None:
            break
        if n_steps == max_steps:
            raise ConvergenceError(
                f"Some models, such as {unfinished.model!r}, need more than {max_steps} steps."
            )
        daily_totals = _aggregate_by_day(
            skew_aware_join(
                grouped_subjects, active.select("model", "fit.beta"), "model"
            ),
            indices,
        )
        totals = _aggregate_by_model(_risk_sets(daily_totals, indices), indices)
        updated = checkpoint(
            active.join(totals, "model")
            .withColumn("fit", apply_newton_step("fit", "totals"))
            .drop("totals")
        )
        active = updated.where(is_searching)
        finished = finished.union(updated.where(~is_searching))

    factors = finished.select(
        "*", F.posexplode(F.lit(list(covariates))).alias("at", "factor")
    )
    converged_fit = F.when(F.col("fit.state") == cox_steps.CONVERGED, F.col("fit"))
    estimates = {
        "coefficient": converged_fit["beta"][F.col("at")],
        "std_error": converged_fit["errors"][F.col("at")],
    }
    return factors.select(
        F.col("model").alias(model),
        "factor",
        "n_subjects",
        "n_failed",
        *alias_columns(estimates),
    )


def check_proportionality(
    subjects: DataFrame,
    fitted: DataFrame,
    model: str,
    stratum: str,
    covariates: Sequence[str],
) -> DataFrame:
    """Test the proportional-hazards assumption for each ``factor`` of each model ``fitted`` by :func:`fit_cox_models`.

    Uses the score test of Grambsch and Therneau (1994) against a coefficient that is linear in ln(1 + day).
    ``drift`` estimates that slope and is positive if the factor's hazard ratio increases over time. ``drift``,
    ``chi_square`` and ``p_value`` are null if no trend is identifiable, e.g. when all failures occur on the same day.
    Models without coefficients are omitted.
    """
    indices = range(len(covariates))
    grouped_subjects = _group_identical_subjects(subjects, model, stratum, covariates)
    daily_totals = _aggregate_by_day(
        skew_aware_join(
            grouped_subjects, _coefficients(fitted, model, covariates), "model"
        ),
        indices,
    )
    risk_sets = _risk_sets(daily_totals, indices).selectExpr(
        "*", "log1p(greatest(day, 0)) AS log_day"
    )
    score_sql = _sum_array_sql(
        f"log_day * ({residual})" for residual in _residuals(indices)
    )
    information_sql = _sum_array_sql(
        f"pow(log_day, {power}) * {covariance}"
        for power in range(3)
        for covariance in _covariances(indices)
    )
    totals = risk_sets.groupBy("model").agg(
        F.expr(
            f"struct({score_sql} AS score, {information_sql} AS information) AS totals"
        )
    )

    @F.arrow_udf(from_arrow_type(_DRIFTS_TYPE))
    def run_score_tests(totals: pa.Array) -> pa.Array:
        return pa.array(list(map(cox_steps.drifts, totals.to_pylist())), _DRIFTS_TYPE)

    test_results = totals.select(
        F.col("model").alias(model),
        F.posexplode(run_score_tests("totals")).alias("_at", "_test"),
    )
    return test_results.select(
        model, F.get(F.lit(list(covariates)), "_at").alias("factor"), "_test.*"
    )


def with_expected_failures(
    subjects: DataFrame,
    fitted: DataFrame,
    model: str,
    stratum: str,
    covariates: Sequence[str],
) -> DataFrame:
    """Add each subject's ``expected`` failure count, keeping only models with ``fitted`` coefficients.

    The value is the stratum's Breslow cumulative baseline hazard through the subject's ``day``, times their hazard
    ratio. It sums to the observed failures within a stratum, and is 0 for subjects censored before the first failure.
    """
    indices = range(len(covariates))
    coefficients = _coefficients(fitted, model, covariates)
    daily_totals = _aggregate_by_day(
        skew_aware_join(
            _group_identical_subjects(subjects, model, stratum, covariates),
            coefficients,
            "model",
        ),
        indices,
    )
    baselines = checkpoint(
        _baseline_hazards(_risk_sets(daily_totals, indices)).toDF(
            model, stratum, "day", "level", "hazard"
        )
    )
    eta = _log_hazard_ratio(covariates)
    scored = skew_aware_join(subjects, coefficients.toDF(model, "_beta"), model).select(
        *subjects.columns, eta.alias("_eta")
    )
    with_baseline = asof_join(
        checkpoint(scored), baselines, [model, stratum], "day", "_baseline"
    )
    expected = F.expr(
        f"zeroifnull(_baseline.hazard * exp(_eta - {_LOG_HAZARD_BAND_WIDTH} * _baseline.level))"
    )
    return with_baseline.withColumn("expected", expected).drop("_eta", "_baseline")


def cross_validate(
    subjects: DataFrame,
    model: str,
    stratum: str,
    covariates: Sequence[str],
    n_folds: int = 5,
    min_failed: int = 1,
) -> DataFrame:
    """Compute each model's within-stratum concordance index, both in-sample and on held-out strata.

    Strata are assigned to ``n_folds`` folds by hash. Each model is fitted once on all strata, giving ``n_pairs`` and
    ``concordance``, and once with each fold held out, whose subjects give ``n_held_out_pairs`` and
    ``held_out_concordance``. All fits share the same passes over the data. A fold is not scored if its training fit has
    no unique finite maximum, and ``held_out_concordance`` is null if no pairs remain. Models with fewer than
    ``min_failed`` failures, no coefficients or no comparable pairs are omitted.
    """
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    eligible_models = (
        subjects.groupBy(model)
        .agg(F.count_if("failed").alias("_n"))
        .where(F.col("_n") >= min_failed)
    )
    cv_subjects = skew_aware_join(
        subjects, checkpoint(eligible_models.select(model)), model, "left_semi"
    )
    cv_subjects = cv_subjects.select(model, stratum, "day", "failed", *covariates)
    cv_subjects = checkpoint(
        cv_subjects.withColumn("_fold", F.pmod(F.hash(stratum), F.lit(n_folds)))
    )

    def replicate_per_fit(held_out_folds: Column) -> DataFrame:
        return cv_subjects.withColumn("_without", F.explode(held_out_folds)).withColumn(
            "_fit", F.struct(model, "_without")
        )

    training = replicate_per_fit(
        F.array_remove(F.sequence(F.lit(_NO_FOLD), F.lit(n_folds - 1)), F.col("_fold"))
    )
    coefficients = _coefficients(
        fit_cox_models(training, "_fit", stratum, covariates), "_fit", covariates
    )
    scored = skew_aware_join(
        replicate_per_fit(F.array(F.lit(_NO_FOLD), "_fold")),
        coefficients.toDF("_fit", "_beta"),
        "_fit",
    )
    scored = scored.withColumns(
        {"_eta": _log_hazard_ratio(covariates), "_seen": F.col("_without") == _NO_FOLD}
    )
    metrics = checkpoint(
        concordance_index(
            scored, [model, "_seen"], "_eta", "day", "failed", within=[stratum]
        )
    )
    held_out = (
        metrics.where("NOT _seen")
        .drop("_seen")
        .toDF(model, "n_held_out_pairs", "held_out_concordance")
    )
    return (
        metrics.where("_seen")
        .drop("_seen")
        .join(held_out, model, "left")
        .fillna(0, ["n_held_out_pairs"])
    )


def _log_hazard_ratio(covariates: Sequence[str]) -> Column:
    return sum(
        F.col("_beta")[i] * F.col(name).cast("double")
        for i, name in enumerate(covariates)
    )


def _group_identical_subjects(
    subjects: DataFrame, model: str, stratum: str, covariates: Sequence[str]
) -> DataFrame:
    """Group by model, stratum, day and covariates, counting subjects (``n``) and failures (``d``).

    Subjects censored between two failure days are moved to the earlier one, which leaves the risk sets unchanged.
    A stratum whose rows are in one partition then shuffles only one row per failure day in each iteration.
    Large strata keep their original days, since they have few distinct days relative to their subject count.
    """
    covariate_cols = {
        f"x{i}": F.col(name).cast("double") for i, name in enumerate(covariates)
    }
    observations = subjects.select(
        "day",
        "failed",
        *alias_columns(
            {"model": F.col(model), "stratum": F.col(stratum), **covariate_cols}
        ),
    )

    def aggregate_counts(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("model", "stratum", "day", *covariate_cols)
        return grouped.agg(F.count("*").alias("n"), F.count_if("failed").alias("d"))

    regular_strata, large_strata = split_and_repartition_groups(
        observations, ["stratum", "model"], observations.count()
    )
    cumulative_window = Window.partitionBy("stratum", "model").orderBy("day")
    last_failure_day = F.max(F.when(F.col("failed"), F.col("day"))).over(
        cumulative_window
    )
    grouped_subjects = aggregate_counts(
        regular_strata.withColumn(
            "day", F.coalesce(last_failure_day, F.min("day").over(cumulative_window))
        )
    )
    return checkpoint(
        grouped_subjects
        if large_strata is None
        else grouped_subjects.union(aggregate_counts(large_strata))
    )


def _coefficients(
    fitted: DataFrame, model: str, covariates: Sequence[str]
) -> DataFrame:
    beta = F.array(
        *(
            F.max(F.when(F.col("factor") == name, F.col("coefficient")))
            for name in covariates
        )
    )
    return checkpoint(
        fitted.where("coefficient IS NOT NULL")
        .groupBy(model)
        .agg(beta)
        .toDF("model", "beta")
    )


def _moment_expressions(indices: range) -> dict[str, str]:
    """Map the column name of each weighted risk-set sum to the SQL expression being weighted."""
    products = {
        f"s_{i}_{j}": f"x{i} * x{j}"
        for i, j in combinations_with_replacement(indices, 2)
    }
    return {"s": "1", **{f"s_{i}": f"x{i}" for i in indices}, **products}


def _aggregate_by_day(grouped_subjects: DataFrame, indices: range) -> DataFrame:
    """Sum the weighted :func:`_moment_expressions` by exit day, along with the count and covariates of failures."""
    scored = grouped_subjects.withColumn(
        "eta", F.expr(" + ".join(f"beta[{i}] * x{i}" for i in indices))
    )
    scored = scored.selectExpr(
        "*",
        f"rint(eta / {_LOG_HAZARD_BAND_WIDTH}) AS band",
        f"n * exp(eta - {_LOG_HAZARD_BAND_WIDTH} * band) AS weight",
    )
    sum_exprs = [
        f"sum(weight * {expr}) AS {name}"
        for name, expr in _moment_expressions(indices).items()
    ]
    sum_exprs += [
        "sum(d) AS d",
        "sum(d * eta) AS d_eta",
        *(f"sum(d * x{i}) AS d_{i}" for i in indices),
    ]
    return scored.groupBy("model", "stratum", "day", "band").agg(
        *map(F.expr, sum_exprs)
    )


def _risk_sets(daily_totals: DataFrame, indices: range) -> DataFrame:
    """Return each day's failures with the risk set's :func:`_moment_expressions` sums, scaled to its highest ``level``.

    Only that band and the one below are numerically significant, so each day's sums go to at most two levels.
    """
    partition_cols = ["model", "stratum"]
    day_desc = F.desc("day")
    daily_totals = daily_totals.withColumn(
        "top", F.max("band").over(Window.partitionBy(*partition_cols).orderBy(day_desc))
    )
    daily_totals = daily_totals.withColumn(
        "highest", F.max("band").over(Window.partitionBy(*partition_cols))
    )
    exploded = daily_totals.selectExpr(
        "*",
        "explode(IF(band = top AND top < highest, array(top, top + 1), array(top))) AS level",
    )
    at_risk_window = Window.partitionBy(*partition_cols, "level").orderBy(day_desc)
    scale = F.expr(f"exp({_LOG_HAZARD_BAND_WIDTH} * (band - level))")
    cumulative = exploded.withColumns(
        {
            name: F.sum(scale * F.col(name)).over(at_risk_window)
            for name in _moment_expressions(indices)
        }
    )
    return cumulative.where("d > 0 AND level = top")


def _baseline_hazards(risk_sets: DataFrame) -> DataFrame:
    """Compute each stratum's cumulative baseline ``hazard`` on each failure day, scaled to that day's ``level``.

    Levels can only decrease as subjects exit, so each day's increment is added at its own level and the one below.
    """
    increments = risk_sets.selectExpr(
        "model",
        "stratum",
        "day",
        "top",
        "d / s rise",
        "explode(array(top, top - 1)) level",
    )
    cumulative_window = Window.partitionBy("model", "stratum", "level").orderBy("day")
    cumulative = increments.withColumn(
        "hazard",
        F.sum(F.expr(f"rise * exp({_LOG_HAZARD_BAND_WIDTH} * (level - top))")).over(
            cumulative_window
        ),
    )
    return cumulative.where("level = top").select(
        "model", "stratum", "day", "level", "hazard"
    )


def _aggregate_by_model(risk_sets: DataFrame, indices: range) -> DataFrame:
    agg_exprs = [
        "sum(d) AS n_failed",
        f"sum(d_eta - d * ({_LOG_HAZARD_BAND_WIDTH} * level + ln(s))) AS likelihood",
        f"{_sum_array_sql(_residuals(indices))} AS gradient",
        f"{_sum_array_sql(f'd * s_{i}_{i} / s' for i in indices)} AS moments",
        f"{_sum_array_sql(_covariances(indices))} AS information",
    ]
    return risk_sets.groupBy("model").agg(
        F.struct(*map(F.expr, agg_exprs)).alias("totals")
    )


def _residuals(indices: range) -> list[str]:
    """Build SQL for a day's summed Schoenfeld residuals: failures' covariates minus the risk set's weighted mean."""
    return [f"d_{i} - d * s_{i} / s" for i in indices]


def _covariances(indices: range) -> list[str]:
    return [
        f"d * (s_{min(i, j)}_{max(i, j)} / s - s_{i} / s * (s_{j} / s))"
        for i, j in product(indices, indices)
    ]


def _sum_array_sql(exprs: Iterable[str]) -> str:
    return f"array({', '.join(f'sum({expr})' for expr in exprs)})"
