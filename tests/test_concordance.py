"""Test concordance and Cox cross-validation against brute-force counts and reference fits, using synthetic subjects."""

import math
import random
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest

from cohortwatch.catalog import JOBS
from cohortwatch.operators.concordance import concordance_index
from cohortwatch.plans.risk.cox import _group_identical_subjects, cross_validate
from tests.comparing import collect_sorted_rows
from tests.inventing import day, write_tables
from tests.test_hazards import (
    FACTORS,
    NO_MAXIMUM_CASES,
    compute_reference_totals,
    simulate_trial,
)
from tests.test_jobs import get_query_plan

SCORED_SCHEMA = "site string, stratum int, time int, failed boolean, score double"


def brute_force_concordance(rows: list[tuple]) -> tuple:
    """Return the comparable pair count and concordance index for ``(stratum, time, failed, score)`` rows."""
    pair_scores = [
        (score > other_score) + (score == other_score) / 2
        for (stratum, time, failed, score), (
            other_stratum,
            other_time,
            other_failed,
            other_score,
        ) in permutations(rows, 2)
        if stratum == other_stratum
        and failed
        and (other_time > time or other_time == time and not other_failed)
    ]
    return len(pair_scores), (
        pytest.approx(sum(pair_scores) / len(pair_scores)) if pair_scores else None
    )


def reference_fit(subjects: list[tuple]) -> np.ndarray:
    beta = np.zeros(len(FACTORS))
    for _ in range(12):
        totals = compute_reference_totals(subjects, beta)
        beta = beta + np.linalg.solve(totals["information"], totals["gradient"])
    return beta


def score_subjects(subjects: list[tuple], beta: np.ndarray) -> list[tuple]:
    return [(*subject[:3], math.fsum(subject[3:] * beta)) for subject in subjects]


def test_handles_ties_null_keys_and_skewed_strata(spark, either_route):
    rng = random.Random(3)
    rows_by_site = defaultdict(list)
    for i in range(450):
        site, stratum = (
            ("large", 1)
            if i % 3 == 0
            else (rng.choice(["a", "b", None]), rng.choice([1, 2, None]))
        )
        time, score = rng.choice([*range(-3, 9), 2**31 - 1]), rng.choice(
            [0.0, -0.0, -math.inf, rng.random()]
        )
        rows_by_site[site].append((stratum, time, rng.random() < 0.4, score))
    rows = [
        (site, *row) for site, site_rows in rows_by_site.items() for row in site_rows
    ]
    rows += [("a", 1, None, True, 1.0), ("a", 1, 2, None, 1.0), ("a", 1, 2, True, None)]
    rows += [("nobody fails", 1, time, False, 1.0) for time in (1, 2)] + [
        ("all at once", 1, 4, True, 1.0)
    ] * 2

    result_df = concordance_index(
        spark.createDataFrame(rows, SCORED_SCHEMA),
        ["site"],
        "score",
        "time",
        "failed",
        within=["stratum"],
    )

    assert {row[0]: row[1:] for row in collect_sorted_rows(result_df)} == {
        site: brute_force_concordance(site_rows)
        for site, site_rows in rows_by_site.items()
    }


def test_counts_billions_of_pairs_without_materializing_them(spark):
    n = 100_000
    df = spark.range(n).selectExpr(
        "0 AS `group`", "id div 1000 AS place", "true AS late", "-(id div 2000) AS bit"
    )
    n_pairs = n * (n - 1000) / 2
    n_tied = n // 2000 * 1000**2
    actual = collect_sorted_rows(
        concordance_index(df, ["group"], "bit", "place", "late")
    )
    assert actual == [(0, n_pairs, pytest.approx(1 - n_tied / 2 / n_pairs, rel=1e-12))]


def test_each_fold_is_scored_by_model_trained_on_other_folds(spark):
    trials = {
        "many": simulate_trial(1, 400, 9),
        "one stratum": simulate_trial(2, 150, 1),
        "few failures": simulate_trial(3, 25),
    }
    trials["no maximum"] = NO_MAXIMUM_CASES["only women"]
    schema = "model string, stratum int, day int, failed boolean, dose double, age double, female double"
    subjects_df = spark.createDataFrame(
        [(name, *subject) for name, subjects in trials.items() for subject in subjects],
        schema,
    )
    fold_by_stratum = dict(
        collect_sorted_rows(
            subjects_df.selectExpr("stratum", "pmod(hash(stratum), 3)").distinct()
        )
    )
    held_out = []
    for fold in set(fold_by_stratum.values()):
        train_subjects = [
            subject for subject in trials["many"] if fold_by_stratum[subject[0]] != fold
        ]
        held_out += score_subjects(
            [
                subject
                for subject in trials["many"]
                if fold_by_stratum[subject[0]] == fold
            ],
            reference_fit(train_subjects),
        )
    in_sample = {
        name: brute_force_concordance(
            score_subjects(trials[name], reference_fit(trials[name]))
        )
        for name in ("many", "one stratum")
    }

    actual = collect_sorted_rows(
        cross_validate(
            subjects_df, "model", "stratum", FACTORS, n_folds=3, min_failed=30
        )
    )

    assert actual == [
        ("many", *in_sample["many"], *brute_force_concordance(held_out)),
        ("one stratum", *in_sample["one stratum"], 0, None),
    ]


def test_rejects_single_fold(spark):
    with pytest.raises(ValueError, match="two folds"):
        cross_validate(spark.range(0), "model", "stratum", FACTORS, n_folds=1)


def test_simulated_dose_effect_generalizes_to_held_out_studies_and_noise_does_not(
    spark, tmp_path
):
    rng, subjects, records = random.Random(4), [], []
    studies = [
        {"study_id": study_id, "compound": "harmful" if study_id % 2 else "harmless"}
        for study_id in range(20)
    ]
    for i in range(3000):
        subject_keys = {"subject_id": f"s{i}", "study_id": i % 20}
        dose = rng.choice([0.0, 10.0, 100.0])
        covariates = {
            "dose_mg": dose,
            "age": rng.randrange(20, 80),
            "sex": rng.choice("FM"),
        }
        subjects.append(
            {
                **subject_keys,
                **covariates,
                "first_dose_date": day(0),
                "last_contact_date": day(60),
            }
        )
        onset = int(rng.expovariate((1 + dose * (i % 2) / 10) / 200))
        records.append(
            {**subject_keys, "row_id": i, "sae": "Yes", "start_date": day(onset)}
        )
    data_dir = write_tables(
        tmp_path, {"subjects": subjects, "studies": studies, "ae_records": records}
    )

    result_df = JOBS["serious_hazard_concordance"](spark, data_dir).select(
        "compound", "held_out_concordance"
    )

    assert collect_sorted_rows(result_df) == [
        ("harmful", pytest.approx(0.73, abs=0.04)),
        ("harmless", pytest.approx(0.5, abs=0.05)),
    ]


def test_subjects_are_bucketed_by_failure_day_for_fitting(spark):
    subjects_df = spark.range(100).selectExpr(
        "0 drug", "0 site", "id day", "id IN (10, 60) failed", "1.0 dose"
    )
    result_df = _group_identical_subjects(subjects_df, "drug", "site", ["dose"]).select(
        "day", "n", "d"
    )
    assert collect_sorted_rows(result_df) == [(0, 10, 0), (10, 50, 1), (60, 40, 1)]


def test_small_strata_are_not_shuffled_once_per_bit(spark):
    df = spark.range(200).selectExpr(
        "0 site", "id % 2 stratum", "id time", "true failed", "-id score"
    )
    result_df = concordance_index(
        df, ["site"], "score", "time", "failed", within=["stratum"]
    )

    downstream_plan, generate_node, _ = get_query_plan(result_df).partition("Generate")
    assert generate_node and downstream_plan.count("Exchange") == 1
    assert collect_sorted_rows(result_df) == [(0, 9900, 1)]
