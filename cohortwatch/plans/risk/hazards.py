"""Cox models for the effect of dose, age and sex on the hazard of a first serious event."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.expressions import finite_or_null, alias_columns
from cohortwatch.functions.flags import is_serious
from cohortwatch.functions.subjects import normalized_sex
from cohortwatch.operators.skew import skew_aware_join
from cohortwatch.plans.populations import filter_followed_up, with_compound
from cohortwatch.plans.risk.cox import (
    check_proportionality,
    cross_validate,
    fit_cox_models,
    with_expected_failures,
)
from cohortwatch.sources.workspace import checkpoint

MIN_FAILED = 30

# A site that follows the model exceeds this absolute deviance residual at most about 1% of the time.
MAX_SITE_DEVIATION = 2.58

_MODEL_SPEC = {
    "model": "compound",
    "stratum": "study_id",
    "covariates": ("log_dose", "age_decades", "female"),
}


def first_serious_events(subjects: DataFrame, records: DataFrame) -> DataFrame:
    """Return followed-up subjects with a ``failed`` flag and the ``day`` of failure or censoring after first dose.

    Failure is the first serious record, coded or not, that starts between first dose and last contact, inclusive.
    """
    roster = filter_followed_up(subjects)
    serious_events = records.where(is_serious()).select(
        "row_id", "subject_id", "start_date"
    )
    onsets = skew_aware_join(
        serious_events,
        roster.select("subject_id", "first_dose_date", "last_contact_date"),
        "subject_id",
    )
    by_subject = onsets.where(
        "start_date BETWEEN first_dose_date AND last_contact_date"
    ).groupBy("subject_id")
    outcomes = roster.join(
        by_subject.agg(F.min("start_date").alias("failed_on")), "subject_id", "left"
    )
    day = F.datediff(F.coalesce("failed_on", "last_contact_date"), "first_dose_date")
    return outcomes.withColumns({"day": day, "failed": F.isnotnull("failed_on")})


def hazard_ratios(
    subjects: DataFrame,
    studies: DataFrame,
    records: DataFrame,
    min_failed: int = MIN_FAILED,
) -> DataFrame:
    """Fit a Cox model, stratified by study, for each compound with at least ``min_failed`` failures.

    Only subjects with known age and sex and a finite, non-negative dose are included. The covariates are ``log_dose``,
    which is ln(1 + mg), ``age_decades`` and ``female``. ``std_error`` is the standard error of log ``hazard_ratio``;
    both are null if the compound's likelihood has no unique finite maximum.
    """
    models = fit_cox_models(
        checkpoint(_build_survival_data(subjects, studies, records)),
        **_MODEL_SPEC,
        min_failed=min_failed
    )
    ratio = F.exp("coefficient").alias("hazard_ratio")
    return models.select(
        "compound", "factor", "n_subjects", "n_failed", ratio, "std_error"
    )


def hazard_drifts(
    subjects: DataFrame,
    studies: DataFrame,
    records: DataFrame,
    min_failed: int = MIN_FAILED,
) -> DataFrame:
    """Test the proportional-hazards assumption for each non-null estimate from :func:`hazard_ratios`.

    A small ``p_value`` indicates that the ratio is only an average of a time-varying effect. For dose, a positive
    ``drift`` suggests cumulative toxicity, and a negative one suggests early reactions.
    """
    survival_data = checkpoint(_build_survival_data(subjects, studies, records))
    return check_proportionality(
        survival_data,
        fit_cox_models(survival_data, **_MODEL_SPEC, min_failed=min_failed),
        **_MODEL_SPEC
    )


def hazard_concordances(
    subjects: DataFrame,
    studies: DataFrame,
    records: DataFrame,
    min_failed: int = MIN_FAILED,
    n_folds: int = 5,
) -> DataFrame:
    """Compute the within-study concordance index of each compound's :func:`hazard_ratios` model.

    0.5 is chance and 1 is perfect. ``held_out_concordance`` estimates performance on a new study of the compound; a
    much higher in-sample ``concordance`` indicates overfitting.
    """
    survival_data = checkpoint(
        _build_survival_data(subjects, studies, records, "subject_id")
    )
    return cross_validate(
        survival_data, **_MODEL_SPEC, n_folds=n_folds, min_failed=min_failed
    )


def site_excesses(
    subjects: DataFrame,
    studies: DataFrame,
    records: DataFrame,
    min_failed: int = MIN_FAILED,
    max_deviation: float = MAX_SITE_DEVIATION,
) -> DataFrame:
    """Compare each site's count of subjects with a serious event to the count ``expected`` by its compound's model.

    The expected count adjusts for study and for the dose, age, sex and follow-up of the site's subjects. ``deviation``
    is the Poisson deviance residual. Beyond ``max_deviation``, ``signal`` is ``low`` (possible under-reporting) or
    ``high``. ``ratio`` is null if the expected count is zero. Compounds without hazard ratios are omitted.
    """
    survival_data = checkpoint(
        _build_survival_data(subjects, studies, records, "site_id")
    )
    predictions = with_expected_failures(
        survival_data,
        fit_cox_models(survival_data, **_MODEL_SPEC, min_failed=min_failed),
        **_MODEL_SPEC
    )
    aggregates = {
        "n_subjects": F.count("*"),
        "n_failed": F.count_if("failed"),
        "expected": F.sum("expected"),
    }
    sites = predictions.groupBy("compound", "study_id", "site_id").agg(
        *alias_columns(aggregates)
    )
    ratio = F.try_divide("n_failed", "expected")
    excess = F.col("n_failed") - F.col("expected")
    deviance = 2 * (F.zeroifnull(F.col("n_failed") * F.log(ratio)) - excess)
    deviation = F.sign(excess) * F.sqrt(F.greatest(deviance, F.lit(0.0)))
    signal = F.when(deviation < -max_deviation, "low").when(
        deviation > max_deviation, "high"
    )
    return sites.withColumns({"ratio": ratio, "deviation": deviation, "signal": signal})


def _build_survival_data(
    subjects: DataFrame, studies: DataFrame, records: DataFrame, *extra_columns: str
) -> DataFrame:
    covariates = {
        "log_dose": F.log1p("dose_mg"),
        "age_decades": F.col("age") / 10,
        "female": normalized_sex() == "F",
    }
    complete_cases = subjects.where(
        (finite_or_null("dose_mg") >= 0)
        & F.isnotnull("age")
        & normalized_sex().isNotNull()
    )
    outcomes = first_serious_events(with_compound(complete_cases, studies), records)
    return outcomes.select(
        "compound",
        "study_id",
        *extra_columns,
        "day",
        "failed",
        *alias_columns(covariates)
    )
