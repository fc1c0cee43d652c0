"""Tests for exact-test screening, dose response and the hierarchical model, using synthetic subjects with known effects."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortwatch import limits
from cohortwatch.errors import ConvergenceError
from cohortwatch.plans.risk import jobs
from cohortwatch.plans.risk.dose_response import fit_dose_response
from cohortwatch.plans.risk.signals import estimate_treatment_signals
from tests.comparing import connect_duckdb
from tests.inventing import day, frame, make_records_df


def test_exact_test_screen_matches_brute_force(spark, awkward_dir, awkward_tables):
    dosed_subjects = [
        subject for subject in awkward_tables["subjects"] if subject["first_dose_date"]
    ]
    is_active = {
        row["subject_id"]: (row["treatment_assignment"] or "").lower() != "placebo"
        for row in dosed_subjects
    }
    subjects_by_term = defaultdict(set)
    for record in awkward_tables["ae_records"]:
        if record["pt"] is not None and record["subject_id"] in is_active:
            subjects_by_term[record["pt"]].add(record["subject_id"])
    arm_sizes = Counter(is_active.values())
    expected = {}
    for term, subject_ids in subjects_by_term.items():
        if (n := len(subject_ids)) >= 2:
            n_active = sum(is_active[subject] for subject in subject_ids)
            tail_count = sum(
                math.comb(arm_sizes[True], k) * math.comb(arm_sizes[False], n - k)
                for k in range(n_active, n + 1)
            )
            expected[term] = (
                n_active,
                n - n_active,
                tail_count / math.comb(len(is_active), n),
            )
    sorted_p_values = sorted(p for *_, p in expected.values())

    actual = {
        row.pt: row[1:] for row in jobs.exact_test_screen(spark, awkward_dir).collect()
    }

    assert actual.keys() == expected.keys()
    for term, (n_active, n_placebo, p) in expected.items():
        q = min(
            other_p * len(sorted_p_values) / rank
            for rank, other_p in enumerate(sorted_p_values, start=1)
            if other_p >= p
        )
        assert actual[term] == pytest.approx((n_active, n_placebo, p, q), rel=1e-10)


def fit_by_bisection(
    x: np.ndarray, has_term: np.ndarray
) -> tuple[float | None, float | None]:
    """Return exp(intercept) and exp(slope) by nested bisection on the score equations, independently of Newton's method."""
    x_cases, x_controls = x[has_term], x[~has_term]
    if (
        not len(x_controls)
        or x_cases.max() <= x_controls.min()
        or x_controls.max() <= x_cases.min()
    ):
        return None, None
    levels, level_counts = np.unique(x, return_counts=True)

    def compute_expected_counts(a: float, b: float) -> np.ndarray:
        return level_counts * (1 + np.tanh((a + b * levels) / 2)) / 2

    def find_root(increasing_fn, bound: float) -> float:
        low, high = -bound, bound
        for _ in range(50):
            mid = (low + high) / 2
            low, high = (mid, high) if increasing_fn(mid) < 0 else (low, mid)
        return low

    def solve_intercept(b: float) -> float:
        return find_root(
            lambda a: compute_expected_counts(a, b).sum() - len(x_cases), 1000
        )

    slope = find_root(
        lambda b: compute_expected_counts(solve_intercept(b), b) @ levels
        - x_cases.sum(),
        100,
    )
    return math.exp(solve_intercept(slope)), math.exp(slope)


@pytest.mark.parametrize("levels_per_task", ["100", "3"])
def test_dose_response_matches_bisection(spark, configure, levels_per_task):
    configure({limits.MAX_GROUP_ROWS.setting: levels_per_task})
    rng = np.random.default_rng(6)
    doses = np.repeat([0, 0.25, 2.5, 12, 40, 41, 360], [200, 30, 30, 30, 30, 30, 12])
    x = np.log1p(doses)
    indices = np.arange(len(doses))
    term_masks = {
        "rising": rng.random(len(x)) < x / 7 + 0.02,
        "falling": rng.random(len(x)) < 0.5 / (1 + x),
        "steep": (doses == 360) & (indices != indices[-1]) | (indices == 345),
        "middle only": doses == 12,
        "nearly everyone": indices != 250,
        "everyone": doses >= 0,
        "high only": doses >= 40,
        "touching": (doses > 40) | (indices == 300),
        "part of the lowest": indices < 10,
        "too few": indices % 41 == 0,
    }
    subjects = [
        {"subject_id": str(i), "dose_mg": dose, "first_dose_date": day(0)}
        for i, dose in enumerate(doses)
    ]
    invalid_dosing = [
        {"dose_mg": dose, "first_dose_date": day(0)}
        for dose in (None, -1.0, math.nan, math.inf)
    ]
    invalid_dosing.append({"dose_mg": 1.0, "first_dose_date": None})
    subjects += [
        {"subject_id": f"odd {i}", **fields} for i, fields in enumerate(invalid_dosing)
    ]
    events = [
        {"subject_id": str(i), "pt": term}
        for term, mask in term_masks.items()
        for i in np.flatnonzero(mask)
    ]
    events += [
        {"subject_id": f"odd {i}", "pt": term}
        for term in term_masks
        for i in range(len(invalid_dosing))
    ] + events[:50]

    fits = fit_dose_response(
        frame(spark, "subjects", subjects), make_records_df(spark, events)
    ).collect()

    assert {row.pt for row in fits} == term_masks.keys() - {"too few"}
    assert sum(row.odds_ratio is None for row in fits) == 4
    for row in fits:
        expected = fit_by_bisection(x, term_masks[row.pt])
        assert row.n_subjects == term_masks[row.pt].sum()
        assert row[2:] == (
            expected if None in expected else pytest.approx(expected, rel=1e-8, abs=0)
        ), row.pt


def test_fit_raises_convergence_error_after_max_steps(spark, either_route):
    subjects = (
        {"subject_id": str(i), "dose_mg": float(i), "first_dose_date": day(0)}
        for i in range(40)
    )
    events = ({"subject_id": str(i), "pt": "Rash"} for i in range(9, 40, 2))
    with pytest.raises(ConvergenceError, match="Rash"):
        fit_dose_response(
            frame(spark, "subjects", subjects),
            make_records_df(spark, events),
            max_steps=2,
        )


def test_dose_response_solves_the_score_equations_on_sample_data(spark, sample_dir):
    with connect_duckdb(sample_dir) as connection:
        subjects = connection.sql(
            """SELECT ln(1 + dose_mg), list(pt) FROM subjects LEFT JOIN ae_records USING (subject_id)
            WHERE first_dose_date IS NOT NULL AND dose_mg >= 0 GROUP BY subject_id, dose_mg"""
        ).fetchall()
    x = np.array([log_dose for log_dose, _ in subjects])
    fits = jobs.dose_response_fit(spark, sample_dir).collect()
    assert len(fits) > 100
    for fit in fits:
        odds = fit.base_odds * fit.odds_ratio**x
        residuals = np.array([fit.pt in terms for _, terms in subjects]) - odds / (
            1 + odds
        )
        assert (residuals.sum(), residuals @ x) == pytest.approx((0, 0), abs=1e-7)


def test_hierarchical_model_detects_only_simulated_effects(spark):
    """Treatment triples the risk of every liver term and one skin term. High-risk studies are mostly active, as a confounder."""
    rng = random.Random(7)
    organ_by_term = {
        f"{organ} {i}": organ for organ in ("liver", "skin", "heart") for i in range(12)
    }
    elevated_terms = {
        term for term, organ in organ_by_term.items() if organ == "liver"
    } | {"skin 0"}
    subjects, events = [], []
    for i in range(6000):
        study_id = i % 10
        is_high_risk = study_id < 5
        is_active = rng.random() < (0.8 if is_high_risk else 0.3)
        treatment = "Active" if is_active else "Placebo"
        dosing = {"treatment_assignment": treatment, "first_dose_date": day(0)}
        subjects.append({"subject_id": str(i), "study_id": study_id, **dosing})
        for term in organ_by_term:
            if rng.random() < (0.06 if is_high_risk else 0.02) * (
                3 if is_active and term in elevated_terms else 1
            ):
                events.append({"subject_id": str(i), "pt": term})
    organ_by_term |= {"liver unseen": "liver", "heart unseen": "heart"}
    events += [
        {"pt": term}
        for term in ("liver unseen", "heart unseen", "not in the dictionary", None)
    ]
    dictionary_df = frame(
        spark,
        "term_dictionary",
        ({"pt": pt, "organ_class": organ} for pt, organ in organ_by_term.items()),
    )

    signals_df = estimate_treatment_signals(
        frame(spark, "subjects", subjects),
        make_records_df(spark, events),
        dictionary_df,
    )
    actual = {row.pt: row for row in signals_df.collect()}

    assert actual.keys() == {*organ_by_term, "not in the dictionary"}
    assert all(actual[term].probability_raised > 0.99 for term in elevated_terms)
    unaffected = [
        actual[term]
        for term in organ_by_term.keys() - elevated_terms
        if "unseen" not in term
    ]
    assert sum(
        row.odds_ratio_low < 1 < row.odds_ratio_high for row in unaffected
    ) >= 0.9 * len(unaffected)
    assert (
        actual["liver unseen"].n_studies == 0
        and actual["liver unseen"].probability_raised > 0.95
    )
    assert 0.2 < actual["heart unseen"].probability_raised < 0.8
    assert actual["not in the dictionary"].probability_raised == pytest.approx(0.5)
