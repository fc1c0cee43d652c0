"""Logistic regression scoring, with 20% of the labelled rows held out for testing."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.errors import ConvergenceError
from cohortwatch.functions.cohorts import is_placebo
from cohortwatch.functions.expressions import finite_or_null, normalize_text
from cohortwatch.functions.flags import is_serious, led_to_discontinuation
from cohortwatch.operators.skew import skew_aware_join
from cohortwatch.plans.incidence.by_cohort import SEVERITY_GRADES
from cohortwatch.plans.populations import filter_dosed, filter_coded_events
from cohortwatch.sources.workspace import checkpoint, stage

HOLDOUT_MODULUS = 5

_MAX_ITERATIONS = 1000

# Smoothing prior: a term's observed-to-expected ratio gets 50% weight at this many expected serious events.
_PRIOR_EVENTS = 2.0


def assign_train_test_split(key: str) -> Column:
    return F.when(F.col(key) % HOLDOUT_MODULUS == 0, "test").otherwise("train")


def predict_discontinuation_risk(subjects: DataFrame, records: DataFrame) -> DataFrame:
    """Predict each dosed subject's ``risk`` of discontinuing because of an event, from dose, age, sex and weight.

    Entire sites are held out, so the test set measures how the model generalizes to unseen sites.
    """
    discontinued_subjects = (
        records.where(led_to_discontinuation())
        .selectExpr("subject_id", "true AS discontinued")
        .distinct()
    )
    labelled_subjects = (
        filter_dosed(subjects)
        .join(discontinued_subjects, "subject_id", "left")
        .fillna(False, ["discontinued"])
    )
    cleaned_dose = F.coalesce(finite_or_null("dose_mg"), F.when(is_placebo(), 0.0))
    labelled_subjects = labelled_subjects.withColumns(
        {"split": assign_train_test_split("site_id"), "dose_mg": cleaned_dose}
    )
    risk = fit_logistic_regression(
        labelled_subjects.where("split = 'train'"),
        F.col("discontinued"),
        _subject_features(),
    )
    return labelled_subjects.select(
        "subject_id", "split", "discontinued", risk.alias("risk")
    )


def predict_seriousness(records: DataFrame, subjects: DataFrame) -> DataFrame:
    """Predict each event's probability of being serious as ``score``, regardless of its ``sae`` value.

    A base regression is fitted on severity and subject features. Its odds are then scaled for each term by
    the ratio of observed to expected serious events in training, shrunk towards 1 for rare terms.
    """
    split = F.when(
        F.col("sae").isin("Yes", "No"), assign_train_test_split("row_id")
    ).otherwise("unlabelled")
    events = filter_coded_events(records).select(
        *("row_id", "subject_id", split.alias("split"), is_serious().alias("serious")),
        *(
            normalize_text("pt").alias("term"),
            normalize_text("severity_label").alias("grade"),
        ),
    )
    subject_attributes = subjects.select(
        "subject_id", "age", "sex", "weight_kg", "dose_mg"
    )
    events = stage(skew_aware_join(events, subject_attributes, "subject_id", "left"))
    train_df = events.where("split = 'train'")
    features = [
        *(F.col("grade").eqNullSafe(grade) for grade in SEVERITY_GRADES),
        *_subject_features(),
    ]
    base_probability = fit_logistic_regression(train_df, F.col("serious"), features)
    odds_multiplier = (F.count_if("serious") + _PRIOR_EVENTS) / (
        F.sum(base_probability) + _PRIOR_EVENTS
    )
    term_multipliers = checkpoint(
        train_df.groupBy("term").agg(odds_multiplier.alias("excess"))
    )
    scored_events = skew_aware_join(
        events.withColumn("general", base_probability), term_multipliers, "term", "left"
    ).fillna(1.0, ["excess"])
    return scored_events.selectExpr(
        "row_id",
        "split",
        "general * excess / (general * excess + (1 - general)) AS score",
    )


def fit_logistic_regression(
    train_df: DataFrame, label: Column, features: Sequence[Column]
) -> Column:
    """Fit a lightly regularized logistic regression and return its probability as an expression over ``features``.

    Missing and infinite values are imputed with the feature mean. Duplicate rows are first collapsed into
    one weighted row, so the optimiser only iterates over distinct rows.
    """
    feature_values = [finite_or_null(feature.cast("double")) for feature in features]
    feature_names = [f"x{i}" for i in range(len(feature_values))]
    examples = train_df.select(label.cast("double"), *feature_values).toDF(
        "label", *feature_names
    )
    weighted_examples = checkpoint(examples.groupBy("label", *feature_names).count())
    means = [
        f"sum({name} * count) / sum(IF({name} IS NULL, NULL, count))"
        for name in ("label", *feature_names)
    ]
    n_rows, positive_rate, *means = weighted_examples.selectExpr(
        "sum(count)", *means
    ).first()
    if positive_rate in (None, 0, 1):
        return F.lit(0.5 if positive_rate is None else positive_rate)

    def centre_and_impute(columns: Sequence[Column]) -> list[Column]:
        return [
            F.zeroifnull(column - (mean or 0.0)) for column, mean in zip(columns, means)
        ]

    vectors = weighted_examples.withColumn(
        "features",
        array_to_vector(
            F.array(*centre_and_impute([F.col(name) for name in feature_names]))
        ),
    )
    model = LogisticRegression(
        weightCol="count", regParam=1 / n_rows, tol=1e-5, maxIter=_MAX_ITERATIONS
    ).fit(vectors)
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise ConvergenceError(
            f"The regression did not converge within {_MAX_ITERATIONS} steps."
        )
    weights = model.coefficients.toArray().tolist()
    log_odds = sum(
        (
            value * weight
            for value, weight in zip(centre_and_impute(feature_values), weights)
        ),
        F.lit(model.intercept),
    )
    return 1 / (1 + F.exp(-log_odds))


def _subject_features() -> list[Column]:
    return [
        F.log1p("dose_mg"),
        F.col("age"),
        normalize_text("sex") == "f",
        F.col("weight_kg"),
    ]
