"""Test residual re-identification risk in a data release, using synthetic subjects."""

import random

import pytest

from cohortwatch.catalog import JOBS
from cohortwatch.operators.anonymity import min_anonymity_set_sizes
from cohortwatch.plans.regulatory import release
from tests.comparing import collect_sorted_rows
from tests.inventing import write_tables
from tests.test_jobs import get_query_plan


def test_anonymity_set_sizes_match_brute_force(spark, either_route):
    rng = random.Random(2)
    attackers = {"nothing": [], "town": ["town"], "both": ["town", "job"]}
    subject_ids = [None] * 100 + [rng.randrange(60) for _ in range(200)]
    rows = [
        {
            "who": subject_id,
            "town": rng.choice([None, *"aaabcde"]),
            "job": rng.randrange(25),
        }
        for subject_id in subject_ids
    ]

    def count_matching_subjects(target_row: dict, quasi_identifiers: list[str]) -> int:
        return len(
            {
                row["who"]
                for row in rows
                if all(row[name] == target_row[name] for name in quasi_identifiers)
            }
        )

    expected = [
        (
            subject_id,
            attacker,
            min(
                count_matching_subjects(row, quasi_identifiers)
                for row in rows
                if row["who"] == subject_id
            ),
        )
        for subject_id in set(subject_ids)
        for attacker, quasi_identifiers in attackers.items()
    ]
    result_df = min_anonymity_set_sizes(
        spark.createDataFrame(rows, "who int, town string, job int"), ["who"], attackers
    )
    assert collect_sorted_rows(result_df) == sorted(expected, key=repr)


def test_rare_term_or_cohort_increases_disclosure_risk_in_stored_release(
    spark, tmp_path, store
):
    shared_fields = {"study_id": 1, "sex": "F", "age": 44}
    subjects = [
        {
            "subject_id": subject_id,
            "group_label": "high" if subject_id in "ab" else "low",
            **shared_fields,
        }
        for subject_id in "abcdefg"
    ]
    terms = [
        ("g", "Hiccups"),
        ("g", "Hiccups"),
        *((subject_id, "Rash") for subject_id in "abcdefg"),
    ]
    records = [
        {"row_id": row_id, "subject_id": subject_id, "pt": term}
        for row_id, (subject_id, term) in enumerate(terms)
    ]
    data_dir = write_tables(tmp_path, {"subjects": subjects, "ae_records": records})
    JOBS["deidentified_data_release"](spark, data_dir, store.path)

    assert collect_sorted_rows(
        release.disclosure_risks(store.read(release.RELEASE))
    ) == [
        (1, "cohort and term", 7, 3, 1, 1, pytest.approx(2.8 / 7)),
        (1, "cohort", 7, 2, 0, 2, pytest.approx(2 / 7)),
        (1, "demographics", 7, 0, 0, 7, pytest.approx(1 / 7)),
        (1, "term", 7, 1, 1, 1, pytest.approx((1 + 6 / 7) / 7)),
    ]


def test_rows_are_not_shuffled_once_per_attacker(spark):
    df = spark.range(120).selectExpr(
        "id div 2 AS who", "id div 40 AS town", "id % 4 AS job"
    )
    result_df = min_anonymity_set_sizes(
        df, ["who"], {"town": ["town"], "both": ["town", "job"]}
    )

    downstream_plan, generate_node, _ = get_query_plan(result_df).partition("Generate")
    assert generate_node and downstream_plan.count("Exchange") == 1
    assert (
        collect_sorted_rows(result_df.drop("who"))
        == [("both", 10)] * 60 + [("town", 20)] * 60
    )


def test_anonymity_set_sizes_across_small_large_and_null_groups(spark, either_route):
    rows = [(subject_id, "city", subject_id % 2) for subject_id in range(30)] + [
        (0, None, 5),
        (0, None, 5),
        (1, None, 5),
        (2, None, None),
    ]
    df = spark.createDataFrame(rows, "who int, town string, job int")
    result_df = min_anonymity_set_sizes(
        df, ["who"], {"town": ["town"], "both": ["town", "job"]}
    )
    expected = [
        (subject_id, "town", 3 if subject_id < 3 else 30) for subject_id in range(30)
    ]
    expected += [
        (subject_id, "both", {0: 2, 1: 2, 2: 1}.get(subject_id, 15))
        for subject_id in range(30)
    ]
    assert collect_sorted_rows(result_df) == sorted(expected, key=repr)
