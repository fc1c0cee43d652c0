"""Test borrowed placebo control matching and tolerated dose selection, using synthetic subjects."""

import random
import statistics
from fractions import Fraction

import pytest

from cohortwatch.catalog import JOBS, load_sql
from cohortwatch.plans.risk import controls
from cohortwatch.plans.risk.tolerability import select_doses
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.inventing import day, frame, write_tables


def test_uncontrolled_study_subjects_are_matched_or_reported_with_reason(
    spark, tmp_path, store
):
    def make_subject(
        subject_id: str, study_id: int, age: int | None = 40, **overrides
    ) -> dict:
        defaults = {"sex": "F", "weight_kg": 70.0, "first_dose_date": day(0)}
        return {
            "subject_id": subject_id,
            "study_id": study_id,
            "age": age,
            **defaults,
            **overrides,
        }

    placebo = {"treatment_assignment": "PLACEBO"}
    subjects = [
        *(
            make_subject("b", 1, 39, **placebo),
            make_subject("B", 1, 41, **placebo),
            make_subject("c", 4, **placebo),
        ),
        *(
            make_subject("tie", 2, sex=" f "),
            make_subject("far", 2, 9, weight_kg=900.0),
            make_subject("man", 2, sex="M"),
        ),
        *(
            make_subject("ageless", 2, None),
            make_subject("boundless", 2, weight_kg=float("inf")),
            make_subject("lost", 9),
        ),
        *(
            make_subject("undosed placebo", 3, first_dose_date=None, **placebo),
            make_subject("controlled", 3),
        ),
    ]
    studies = [
        {"study_id": study_id, "compound": "other" if study_id == 4 else "same"}
        for study_id in (1, 2, 3, 4)
    ]
    terms = [
        ("tie", "Rash"),
        ("tie", "Rash"),
        ("B", "Rash"),
        ("b", "Rash"),
        ("b", "Cough"),
        ("man", "Fever"),
    ]
    records = [{"subject_id": subject_id, "pt": term} for subject_id, term in terms]
    data_dir = write_tables(
        tmp_path, {"subjects": subjects, "studies": studies, "ae_records": records}
    )

    comparison_df = JOBS["borrowed_placebo_controls"](spark, data_dir, store.path)

    assert collect_sorted_rows(comparison_df) == [
        (2, "Cough", 2, 0, 1),
        (2, "Rash", 2, 1, 2),
    ]
    assert collect_sorted_rows(store.read(controls.PAIRS)) == [
        (2, "far", "b", 860.0),
        (2, "tie", "B", 1.0),
    ]
    assert collect_sorted_rows(store.read(controls.UNMATCHED)) == [
        *[(2, "ageless", "no age"), (2, "boundless", "no weight")],
        *[
            (2, "man", "no placebo subject of this compound and sex"),
            (9, "lost", "unknown study"),
        ],
    ]


def test_balance_shows_reused_controls_and_studies_without_pairs(spark):
    ages = {"a": 30, "b": 30, "c": 50, "d": 50, "often": 20, "once": 20}
    subjects = [
        {"subject_id": subject_id, "age": age, "weight_kg": 70.0}
        for subject_id, age in ages.items()
    ]
    pairs = [
        (1, "a", "often", 10.0),
        (1, "b", "often", 10.0),
        (1, "c", "often", 30.0),
        (1, "d", "once", 30.0),
    ]
    pairs = spark.createDataFrame(
        pairs, ["study_id", "subject_id", "control_id", "distance"]
    )
    unmatched_df = spark.createDataFrame([(1,), (2,), (2,)], ["study_id"])
    assert collect_sorted_rows(
        controls.summarize_balance(
            pairs, unmatched_df, frame(spark, "subjects", subjects)
        )
    ) == [
        (1, 4, 1, 2, 1.6, 20.0, 30.0, pytest.approx(20 / 50**0.5), None),
        (2, 0, 2, 0, 0.0, None, None, None, None),
    ]


def test_stored_pairs_match_brute_force_sql(spark, sample_dir, store):
    comparison_df = JOBS["borrowed_placebo_controls"](spark, sample_dir, store.path)
    assert_matches_sql(
        store.read(controls.PAIRS), load_sql("placebo_pairs"), sample_dir, at_least=10
    )
    assert_matches_sql(comparison_df, load_sql("borrowed_placebo_controls"), sample_dir)


def reference_isotonic_rates(doses: list[tuple[int, int]]) -> list[Fraction]:
    pools = []
    for n_evaluable, n_toxic in doses:
        pools.append((n_toxic, n_evaluable, 1))
        while len(pools) > 1 and Fraction(*pools[-2][:2]) > Fraction(*pools[-1][:2]):
            pools[-2:] = [tuple(map(sum, zip(*pools[-2:])))]
    return [
        Fraction(n_toxic, n_evaluable)
        for n_toxic, n_evaluable, n_doses in pools
        for _ in range(n_doses)
    ]


def test_fitted_rates_and_selected_doses_match_pool_adjacent_violators(
    spark, either_route
):
    rng = random.Random(4)
    studies = [
        [(n := rng.randint(1, 6), rng.randint(0, n // 2)) for _ in range(size)]
        for size in range(1, 12)
    ]
    studies.append(
        [(3, sum(rng.random() < i / 500 for _ in range(3))) for i in range(400)]
    )
    studies.append([*((100, n_toxic) for n_toxic in range(1, 60)), (10**5, 0)])
    studies += [[(3, 1), (9, 2), (2, 1)], [(2, 0)], [(4 * 10**17, 10**17 + 1)]]
    rows, expected = [], []
    for study_id, doses in enumerate(studies):
        rates = reference_isotonic_rates(doses)
        selected_index = max(
            (i for i, rate in enumerate(rates) if 4 * rate <= 1 and doses[i][0] >= 3),
            default=None,
        )
        rows += [(study_id, i + 0.5, *dose) for i, dose in enumerate(doses)]
        expected += [
            (study_id, i + 0.5, *dose, float(rates[i]), i == selected_index)
            for i, dose in enumerate(doses)
        ]
    doses_df = spark.createDataFrame(
        rows, "study_id bigint, dose_mg double, n_evaluable bigint, n_toxic bigint"
    )
    assert collect_sorted_rows(select_doses(doses_df)) == sorted(expected, key=repr)


def test_reusing_controls_does_not_reduce_standard_error(spark, either_route):
    # The "distinct" and "reused" compounds each have four matched sets with the same outcomes, of 1 or 10 pairs per set.
    outcomes, pairs, affected_ids = (
        [(1, 0), (1, 0), (0, 1), (0, 0)],
        [(3, "only", "its control")],
        ["only"],
    )
    for study_id, set_size in ((1, 1), (2, 10)):
        for i, (treated, control) in enumerate(outcomes):
            treated_ids = [f"{study_id} subject {i} {j}" for j in range(set_size)]
            pairs += [
                (study_id, subject_id, f"{study_id} control {i}")
                for subject_id in treated_ids
            ]
            affected_ids += (
                treated_ids * treated + [f"{study_id} control {i}"] * control
            )
    compounds = {1: "distinct", 2: "reused", 3: "single"}
    studies_df = frame(
        spark,
        "studies",
        (
            {"study_id": study_id, "compound": name}
            for study_id, name in compounds.items()
        ),
    )
    records_df = frame(
        spark,
        "ae_records",
        ({"subject_id": subject_id, "pt": "Rash"} for subject_id in affected_ids * 2),
    )
    pairs = spark.createDataFrame(
        pairs, "study_id bigint, subject_id string, control_id string"
    )

    paired_std_error = pytest.approx(
        statistics.stdev(treated - control for treated, control in outcomes) / 2
    )
    assert collect_sorted_rows(
        controls.risk_differences(pairs, studies_df, records_df)
    ) == [
        ("distinct", "Rash", 4, 4, 2, 1, 0.25, paired_std_error),
        ("reused", "Rash", 40, 4, 20, 10, 0.25, paired_std_error),
        ("single", "Rash", 1, 1, 1, 0, 1.0, None),
    ]
