"""Check Cox proportional-hazards fits against a reference using explicit risk sets. All subjects are synthetic."""

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortwatch.catalog import JOBS
from cohortwatch.errors import ConvergenceError
from cohortwatch.plans.risk import cox_steps
from cohortwatch.plans.risk.cox import fit_cox_models
from cohortwatch.plans.risk.hazards import first_serious_events
from tests.comparing import collect_sorted_rows
from tests.inventing import day, frame, make_records_df

FACTORS = ["dose", "age", "female"]


def compute_reference_totals(subjects: list[tuple], beta: np.ndarray) -> dict:
    """Sum the partial log-likelihood statistics over ``(stratum, day, failed, *covariates)`` tuples."""
    data = np.array(subjects, float)
    totals, x = defaultdict(float), data[:, 3:]
    for stratum, time, _, *covariates in data[data[:, 2] == 1]:
        at_risk = x[(data[:, 0] == stratum) & (data[:, 1] >= time)]
        log_total = np.logaddexp.reduce(at_risk @ beta)
        weights = np.exp(at_risk @ beta - log_total)
        centred = at_risk - weights @ at_risk
        totals["n_failed"] += 1
        totals["likelihood"] += covariates @ beta - log_total
        totals["gradient"] += covariates - weights @ at_risk
        totals["moments"] += weights @ at_risk**2
        totals["information"] += centred.T * weights @ centred
    return totals


def assert_maximizes_likelihood(
    subjects: list[tuple], beta: list[float], std_errors: list[float]
) -> None:
    """Check ``beta`` and its standard errors. The log-likelihood is concave, so a zero Newton step implies a maximum."""
    totals = compute_reference_totals(subjects, np.array(beta))
    covariance = np.linalg.inv(totals["information"])
    assert covariance @ totals["gradient"] == pytest.approx([0] * 3, abs=1e-8)
    assert std_errors == pytest.approx(np.sqrt(np.diag(covariance)), rel=1e-6)


def simulate_trial(seed: int, n_subjects: int, n_strata: int = 3) -> list[tuple]:
    """Simulate subjects with a hazard ratio of exp(0.5) per unit dose. Short follow-up produces many tied days."""
    rng, subjects = random.Random(seed), []
    for _ in range(n_subjects):
        stratum = rng.randrange(n_strata)
        dose = rng.choice([0.0, 1.0, 2.5])
        age = rng.randrange(20, 80) / 10
        event_time = rng.expovariate((1 + stratum) * math.exp(0.5 * dose) / 60)
        censor_time = rng.uniform(0, 30)
        subjects.append(
            (
                stratum,
                int(min(event_time, censor_time)),
                event_time < censor_time,
                dose,
                age,
                float(rng.random() < 0.5),
            )
        )
    return subjects


def override_columns(subjects: list[tuple], **overrides) -> list[tuple]:
    rows = (
        dict(zip(["stratum", "day", "failed", *FACTORS], subject))
        for subject in subjects
    )
    return [
        tuple((row | {name: func(row) for name, func in overrides.items()}).values())
        for row in rows
    ]


NO_MAXIMUM_CASES = {
    "only women": override_columns(simulate_trial(1, 150), female=lambda row: 1.0),
    "only men": override_columns(simulate_trial(1, 150), female=lambda row: 0.0),
    "one dose in each stratum": override_columns(
        simulate_trial(2, 150), dose=lambda row: math.log1p(row["stratum"])
    ),
    "age follows dose": override_columns(
        simulate_trial(3, 150), age=lambda row: 3 + 0.7 * row["dose"]
    ),
    "no woman fails": override_columns(
        simulate_trial(4, 150), failed=lambda row: row["failed"] and not row["female"]
    ),
    "no man fails": override_columns(
        simulate_trial(4, 150), failed=lambda row: row["failed"] and row["female"] == 1
    ),
    "the oldest always fail first": override_columns(
        simulate_trial(5, 150), age=lambda row: 9 - row["day"] / 10 + row["failed"] / 20
    ),
    "only dose and sex together tell": override_columns(
        simulate_trial(6, 300),
        dose=lambda row: row["female"]
        + (0 if row["failed"] or row["age"] > 5 else -1.0),
    ),
}
HARD_CASES = {
    "an impossible age fails first": [
        *override_columns(
            simulate_trial(7, 200), age=lambda row: row["age"] + 2 * row["failed"]
        )
    ]
    + [(0, -1, True, 1.0, 9999.0, 0.0)],
    "few women, who fail early": [
        (0, 9 + i % 9, i < 40, i % 3 * 1.0, i % 7 * 1.0, 0.0) for i in range(3000)
    ]
    + [(0, i, True, i % 3 * 1.0, i % 5 * 1.0, float(i != 4)) for i in range(9)],
}


def fit_locally(subjects: list[tuple]) -> dict:
    fit = {
        "beta": np.zeros(3),
        "step": np.zeros(3),
        "best": None,
        "state": cox_steps.SEARCHING,
    }
    for _ in range(200):
        if fit["state"] == cox_steps.SEARCHING:
            fit = cox_steps.step(fit, compute_reference_totals(subjects, fit["beta"]))
    return fit


def fit_with_spark(spark, models: dict[str, list[tuple]], **options) -> dict[str, list]:
    rows = [
        (name, *subject) for name, subjects in models.items() for subject in subjects
    ]
    df = spark.createDataFrame(rows, ["drug", "site", "day", "failed", *FACTORS])
    fitted = {
        (row.drug, row.factor): row
        for row in fit_cox_models(df, "drug", "site", FACTORS, **options).collect()
    }
    return {drug: [fitted[drug, factor] for factor in FACTORS] for drug, _ in fitted}


@pytest.mark.parametrize("name", NO_MAXIMUM_CASES)
def test_solver_detects_likelihood_without_unique_finite_maximum(name):
    assert fit_locally(NO_MAXIMUM_CASES[name])["state"] == cox_steps.NO_MAXIMUM


@pytest.mark.parametrize("name", HARD_CASES)
def test_solver_converges_on_hard_cases(name):
    fit = fit_locally(HARD_CASES[name])
    assert fit["state"] == cox_steps.CONVERGED
    assert_maximizes_likelihood(HARD_CASES[name], fit["beta"], fit["errors"])


def test_solver_converges_with_nearly_collinear_factors():
    nearly_collinear = override_columns(
        simulate_trial(3, 150),
        age=lambda row: 3 + 0.7 * row["dose"] + 2e-5 * row["age"],
    )
    fit = fit_locally(nearly_collinear)
    baseline = fit_locally(simulate_trial(3, 150))
    assert fit["state"] == cox_steps.CONVERGED and 2e-5 * fit["beta"][
        1
    ] == pytest.approx(baseline["beta"][1], rel=1e-4)


def test_fits_multiple_models_with_skewed_sizes(spark, tight_limits):
    models = {
        "dominant": simulate_trial(8, 3000, n_strata=1),
        "small": simulate_trial(9, 120),
        "too few": simulate_trial(10, 20),
    }
    fitted = fit_with_spark(
        spark, models | {"flat": NO_MAXIMUM_CASES["only women"]}, min_failed=30
    )
    assert [(row.coefficient, row.std_error) for row in fitted.pop("flat")] == [
        (None, None)
    ] * 3
    assert sorted(fitted) == ["dominant", "small"] and fitted["dominant"][
        0
    ].coefficient == pytest.approx(0.5, abs=0.1)
    for name, rows in fitted.items():
        assert (rows[0].n_subjects, rows[0].n_failed) == (
            len(models[name]),
            sum(subject[2] for subject in models[name]),
        )
        assert_maximizes_likelihood(
            models[name],
            [row.coefficient for row in rows],
            [row.std_error for row in rows],
        )


def test_fit_handles_weights_that_overflow_doubles(spark):
    outlier = HARD_CASES["an impossible age fails first"]
    separated = NO_MAXIMUM_CASES["the oldest always fail first"]
    # Shift the ages so that the weights straddle a rescaling boundary.
    shift = 100 / float(fit_locally(outlier[:-1])["beta"][1]) - 6
    shifted = override_columns(outlier[:-1], age=lambda row: row["age"] + shift)
    fitted = fit_with_spark(
        spark, {"outlier": outlier, "separated": separated, "shifted": shifted}
    )
    assert [row.coefficient for row in fitted.pop("separated")] == [None] * 3
    assert fitted["outlier"][1].coefficient * 9999 > 1000
    for subjects, rows in ((outlier, fitted["outlier"]), (shifted, fitted["shifted"])):
        assert_maximizes_likelihood(
            subjects, [row.coefficient for row in rows], [row.std_error for row in rows]
        )


def test_exceeding_max_steps_raises_convergence_error(spark):
    with pytest.raises(ConvergenceError, match="'slow'"):
        fit_with_spark(spark, {"slow": simulate_trial(11, 100)}, max_steps=1)


def test_failure_is_first_serious_event_in_observation_window(spark):
    onsets = {
        "first day": [0, 3],
        "last day": [9],
        "before and during": [-1, 4],
        "after": [10],
        "never": [None],
    }
    subjects = [
        {"subject_id": name, "first_dose_date": day(0), "last_contact_date": day(9)}
        for name in onsets
    ]
    records = [
        {
            "subject_id": name,
            "sae": "Yes",
            "start_date": None if onset is None else day(onset),
        }
        for name, subject_onsets in onsets.items()
        for onset in subject_onsets
    ] + [{"subject_id": "never", "sae": "yes", "start_date": day(1)}]
    outcomes_df = first_serious_events(
        frame(spark, "subjects", subjects), make_records_df(spark, records)
    )
    assert collect_sorted_rows(outcomes_df.select("subject_id", "day", "failed")) == [
        *[("after", 9, False), ("before and during", 4, True), ("first day", 0, True)],
        *[("last day", 9, True), ("never", 9, False)],
    ]


def test_serious_event_hazards_on_sample_data(spark, sample_dir):
    def read_rows(name: str) -> list[dict]:
        return pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()

    compounds = {study["study_id"]: study["compound"] for study in read_rows("studies")}
    onsets = defaultdict(list)
    for record in read_rows("ae_records"):
        if record["sae"] == "Yes" and record["start_date"]:
            onsets[record["subject_id"]].append(record["start_date"])
    models = defaultdict(list)
    for subject in read_rows("subjects"):
        start, end, sex = (
            subject["first_dose_date"],
            subject["last_contact_date"],
            (subject["sex"] or "").strip(" ").upper(),
        )
        if (
            None not in (start, end, subject["age"], subject["dose_mg"])
            and start <= end
            and sex in ("F", "M")
        ):
            observed_onsets = [
                onset
                for onset in onsets[subject["subject_id"]]
                if start <= onset <= end
            ]
            covariates = math.log1p(subject["dose_mg"]), subject["age"] / 10, sex == "F"
            outcome = (min(observed_onsets, default=end) - start).days, bool(
                observed_onsets
            )
            models[compounds[subject["study_id"]]].append(
                (subject["study_id"], *outcome, *covariates)
            )

    fitted = {
        (row.compound, row.factor): row
        for row in JOBS["serious_event_hazards"](spark, sample_dir).collect()
    }
    eligible_models = {
        name: subjects
        for name, subjects in models.items()
        if sum(subject[2] for subject in subjects) >= 30
    }
    assert len(fitted) == 3 * len(eligible_models) > 0
    for name, subjects in eligible_models.items():
        rows = [
            fitted[name, factor] for factor in ("log_dose", "age_decades", "female")
        ]
        assert rows[0].n_subjects == len(subjects)
        assert_maximizes_likelihood(
            subjects,
            [math.log(row.hazard_ratio) for row in rows],
            [row.std_error for row in rows],
        )
