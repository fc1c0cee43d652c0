"""Check time-varying effects and expected failures against explicit risk sets. All subjects are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from cohortwatch.catalog import JOBS
from cohortwatch.plans.risk.cox import check_proportionality, with_expected_failures
from tests.inventing import day, write_tables
from tests.test_hazards import (
    FACTORS,
    HARD_CASES,
    NO_MAXIMUM_CASES,
    override_columns,
    fit_locally,
    simulate_trial,
)


def compute_risk_sets(subjects: list[tuple], beta: np.ndarray):
    """For each failure, yield its day, its covariates and every subject's normalised weight in its risk set."""
    data = np.array(subjects, float)
    for stratum, time, _, *covariates in data[data[:, 2] == 1]:
        scores = np.where(
            (data[:, 0] == stratum) & (data[:, 1] >= time), data[:, 3:] @ beta, -np.inf
        )
        yield time, np.array(covariates), np.exp(scores - np.logaddexp.reduce(scores))


def compute_reference_drift(
    subjects: list[tuple], beta: np.ndarray, factor_index: int
) -> tuple[float, float]:
    """Return the first Newton step and the score statistic for an added time-varying covariate."""
    x = np.array(subjects, float)[:, 3:]
    gradient = np.zeros(4)
    information = np.zeros((4, 4))
    for time, covariates, weights in compute_risk_sets(subjects, beta):
        log_day = math.log1p(max(time, 0))
        x_augmented = np.column_stack([x, x[:, factor_index] * log_day])
        gradient += (
            np.append(covariates, covariates[factor_index] * log_day)
            - weights @ x_augmented
        )
        information += np.cov(x_augmented.T, aweights=weights, bias=True)
    step = np.linalg.solve(information, gradient)
    return step[-1], gradient @ step


@pytest.fixture(scope="module")
def models() -> dict[str, tuple[list[tuple], np.ndarray | None]]:
    outlier = HARD_CASES["an impossible age fails first"]
    # Shift the ages so that the weights straddle a rescaling boundary.
    shift = 100 / float(fit_locally(outlier[:-1])["beta"][1]) - 8
    convergent_cases = {
        "dominant": simulate_trial(8, 900, n_strata=1),
        "small": simulate_trial(9, 120),
        "one day": override_columns(simulate_trial(10, 120), day=lambda row: 5),
        "outlier": outlier,
        "shifted": override_columns(outlier[:-1], age=lambda row: row["age"] + shift),
    }
    flat_model = {"flat": (NO_MAXIMUM_CASES["only women"], None)}
    return {
        name: (subjects, fit_locally(subjects)["beta"])
        for name, subjects in convergent_cases.items()
    } | flat_model


@pytest.fixture
def design(spark, models) -> tuple:
    rows = [
        (name, i, *subject)
        for name, (subjects, _) in models.items()
        for i, subject in enumerate(subjects)
    ]
    coefficients = [
        (name, factor, None if beta is None else float(beta[i]))
        for name, (_, beta) in models.items()
        for i, factor in enumerate(FACTORS)
    ]
    subjects_df = spark.createDataFrame(
        rows, ["drug", "number", "site", "day", "failed", *FACTORS]
    )
    return (
        subjects_df,
        spark.createDataFrame(coefficients, ["drug", "factor", "coefficient"]),
        "drug",
        "site",
        FACTORS,
    )


def test_drift_matches_time_varying_covariate_model(design, models):
    actual = {
        (row.drug, row.factor): row for row in check_proportionality(*design).collect()
    }
    assert [actual.pop(("one day", factor))[2:] for factor in FACTORS] == [
        (None, None, None)
    ] * 3
    assert Counter(drug for drug, _ in actual) == dict.fromkeys(
        ["dominant", "small", "outlier", "shifted"], 3
    )
    for (drug, factor), row in actual.items():
        assert (row.drift, row.chi_square) == pytest.approx(
            compute_reference_drift(*models[drug], FACTORS.index(factor)), rel=1e-5
        )


def test_expected_failures_equal_sum_of_risk_set_weights(design, models, tight_limits):
    actual = sorted(
        (row.drug, row.number, row.expected)
        for row in with_expected_failures(*design).collect()
    )
    for name, (subjects, beta) in models.items():
        weight_sums = (
            []
            if beta is None
            else sum(
                weights for *_, weights in compute_risk_sets(subjects, beta)
            ).tolist()
        )
        assert [
            expected for drug, _, expected in actual if drug == name
        ] == pytest.approx(weight_sums)


def test_jobs_detect_increasing_hazard_and_non_reporting_site(spark, tmp_path):
    rng, subjects, records = random.Random(1), [], []
    for i in range(1200):
        site, dose = i % 12, rng.choice([0.0, 20.0])
        covariates = {
            "dose_mg": dose,
            "age": rng.randrange(20, 80),
            "sex": rng.choice("FM"),
        }
        dates = {"first_dose_date": day(0), "last_contact_date": day(100)}
        subjects.append(
            {
                "subject_id": str(i),
                "study_id": 1,
                "site_id": site,
                **covariates,
                **dates,
            }
        )
        onset = int(rng.weibullvariate(130, 4) if dose else rng.expovariate(1 / 400))
        if site and onset <= 100:
            records.append(
                {"subject_id": str(i), "sae": "Yes", "start_date": day(onset)}
            )
    tables = {
        "subjects": subjects,
        "studies": [{"study_id": 1, "compound": "made up"}],
        "ae_records": records,
    }
    data_dir = write_tables(tmp_path, tables)

    drifts = JOBS["serious_hazard_drift"](spark, data_dir).collect()
    assert [(row.factor, row.drift > 0) for row in drifts if row.p_value < 0.001] == [
        ("log_dose", True)
    ]

    sites = JOBS["serious_events_by_site"](spark, data_dir).collect()
    assert [(row.site_id, row.ratio) for row in sites if row.signal == "low"] == [
        (0, 0.0)
    ]
    assert len(sites) == 12 and sum(row.expected for row in sites) == pytest.approx(
        len(records)
    )
