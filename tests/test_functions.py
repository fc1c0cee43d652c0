"""Tests for column expressions: cell formatting, column name cleaning, CSV parsing and tail probabilities."""

import csv
import math
from fractions import Fraction
from statistics import NormalDist

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortwatch.functions import csv_text
from cohortwatch.functions.cells import count_percent_cell
from cohortwatch.functions.names import clean_names
from cohortwatch.functions.statistics import hypergeometric_tail, normal_cdf
from tests.inventing import csv_line

few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)


def evaluate_expression(spark, expression, schema: str, rows) -> list:
    return [
        value
        for (value,) in spark.createDataFrame(list(rows), schema)
        .select(expression)
        .collect()
    ]


def test_count_percent_cell_formatting(spark):
    cases = {
        (0, 5): " 0  (0.0%)",
        (2, 3): " 2 (66.7%)",
        (12, 12): "12  (100%)",
        (2499, 2500): "2499  (100%)",
        (1, 2500): " 1  (0.0%)",
        (123, 1000): "123 (12.3%)",
        (0, 0): " 0   (NA%)",
        (1, 16): " 1  (6.2%)",
        (3, 16): " 3 (18.8%)",
        (23, 80): "23 (28.7%)",
        (3, 2000): " 3  (0.1%)",
        (10**12, 4 * 10**12): "1000000000000 (25.0%)",
    }
    assert evaluate_expression(
        spark, count_percent_cell("n", "denom"), "n long, denom long", cases
    ) == list(cases.values())


def test_percentages_are_formatted_with_one_decimal(spark):
    cells = evaluate_expression(
        spark, count_percent_cell("n", F.lit(1000)), "n long", zip(range(1000))
    )
    assert cells == [f"{n:2d}" + f"({n // 10}.{n % 10}%)".rjust(8) for n in range(1000)]


def clean_headers(spark, *headers: list[str]) -> list[list[str]]:
    return evaluate_expression(
        spark, clean_names(F.col("header")), "header array<string>", zip(headers)
    )


def test_clean_names_converts_to_snake_case(spark):
    names = {
        "subjectId": "subject_id",
        "AEVerbatim": "ae_verbatim",
        "RandomisationID": "randomisation_id",
        "Causality (coded)": "causality_coded",
        "Dose %": "dose_percent",
        "a%b": "a_percent_b",
        "# Visits": "number_visits",
        "1st Report": "x1st_report",
        "day1Dose": "day1dose",
        "Nurse's notes": "nurses_notes",
        " Sévérity  label ": "severity_label",
        "caféÉtat": "cafe_etat",
        "__a..b__": "a_b",
        "?": "x",
    }
    assert clean_headers(spark, list(names)) == [list(names.values())]


def test_clean_names_suffixes_duplicates_until_unique(spark):
    assert clean_headers(
        spark, ["Note", "note", "NOTE", "", ""], ["a", "a", "a_2", "a_2_2"]
    ) == [
        ["note", "note_2", "note_3", "x", "x_2"],
        ["a", "a_2", "a_2_2", "a_2_2_2"],
    ]


@few_examples
@given(
    st.lists(
        st.lists(st.text("aAé2_ %#'ß", max_size=4), min_size=1, max_size=12),
        min_size=20,
        max_size=40,
    )
)
def test_clean_names_returns_unique_names_and_is_idempotent(spark, headers):
    cleaned = clean_headers(spark, *headers)
    assert [len(set(names)) for names in cleaned] == [len(header) for header in headers]
    assert clean_headers(spark, *cleaned) == cleaned


def parse_line_values(spark, lines) -> list[list[str | None]]:
    unescaped_fields = F.transform(
        csv_text.split_fields(F.col("line")), csv_text.unescaped
    )
    values = F.transform(unescaped_fields, csv_text.null_if_missing)
    return [
        fields[:-1]
        for fields in evaluate_expression(spark, values, "line string", zip(lines))
    ]


@few_examples
@given(
    st.lists(
        st.lists(
            st.text('aé\U0001f912 \t,"\\\n\rNA', max_size=5), min_size=1, max_size=5
        ),
        min_size=30,
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_fields_round_trip(spark, records, quoting):
    trimmed = [[field.strip(" \t") for field in record] for record in records]
    expected = [
        [None if field in ("", "NA") else field for field in record]
        for record in trimmed
    ]
    assert (
        parse_line_values(spark, [csv_line(record, quoting) for record in records])
        == expected
    )


def test_opening_quote_is_recognised_only_at_field_start(spark):
    quote_cases = {
        '5" needle,b': ['5" needle', "b"],
        ' "a,b" ,c': ["a,b", "c"],
        '"a"b ,c': ['a"b', "c"],
    }
    assert parse_line_values(spark, quote_cases) == list(quote_cases.values())
    unclosed_cases = {
        'a,"b': True,
        'a,"b""': True,
        '"': True,
        '"a","b"': False,
        'a,5" needle': False,
        '""': False,
    }
    line = F.col("line")
    for is_unclosed in (
        csv_text.ends_inside_quotes(line),
        csv_text.is_unclosed(csv_text.split_fields(line)),
    ):
        assert evaluate_expression(
            spark, is_unclosed, "line string", zip(unclosed_cases)
        ) == list(unclosed_cases.values())


def test_long_field_is_not_truncated(spark):
    narrative = 'said "no",\n' * 100_000 + "end"
    assert parse_line_values(spark, [csv_line(["a", narrative, "z"])]) == [
        ["a", narrative, "z"]
    ]


def compute_tail_probabilities(spark, cases) -> list[float]:
    tail = hypergeometric_tail(*map(F.col, ("hits", "misses", "good", "bad")))
    return evaluate_expression(
        spark, tail, "hits long, misses long, good long, bad long", cases
    )


def test_hypergeometric_tail_matches_exact_arithmetic(spark):
    small_cases = [(hits, misses, 6, 4) for hits in range(7) for misses in range(5)]
    large_cases = [
        (hits, 1000 - hits, 4000, 1200)
        for hits in (0, 500, 740, 769, 800, 900, 970, 1000)
    ]
    cases = [
        *small_cases,
        *large_cases,
        (3, 0, 9, 0),
        (0, 3, 0, 9),
        (2, 0, 10**12, 10**11),
    ]

    def compute_exact_tail(hits, misses, good, bad) -> float:
        draws = hits + misses
        n_combinations = sum(
            math.comb(good, count) * math.comb(bad, draws - count)
            for count in range(hits, draws + 1)
        )
        return float(Fraction(n_combinations, math.comb(good + bad, draws)))

    assert compute_tail_probabilities(spark, cases) == pytest.approx(
        [compute_exact_tail(*case) for case in cases], rel=1e-10, abs=0
    )


def test_hypergeometric_tail_matches_normal_approximation_for_large_population(spark):
    draws, class_size = 10**8, 10**10
    std_dev = math.sqrt(draws / 4 * (1 - draws / (2 * class_size)))
    offsets = [-(10**7), 0, 10_000, 10**7]
    actual = compute_tail_probabilities(
        spark,
        [
            (draws // 2 + offset, draws // 2 - offset, class_size, class_size)
            for offset in offsets
        ],
    )
    assert actual == pytest.approx(
        [NormalDist().cdf((0.5 - offset) / std_dev) for offset in offsets], rel=1e-6
    )


def test_normal_cdf(spark):
    z_scores = [-40.0, -3.0, -0.5, 0.0, 1.0, 1.96, 40.0]
    actual = evaluate_expression(
        spark, normal_cdf(F.col("z")), "z double", zip(z_scores)
    )
    assert actual == pytest.approx([NormalDist().cdf(z) for z in z_scores], abs=1e-7)
