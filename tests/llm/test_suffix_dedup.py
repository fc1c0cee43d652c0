"""Test duplicate substring removal against a brute-force search that indexes every substring."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwatch.llm import jobs
from cohortwatch.llm.batches import Texts
from cohortwatch.llm.prefix_free import PrefixFreeParser
from cohortwatch.llm.suffix_dedup import kept_text, remove_duplicate_substrings
from tests.comparing import collect_sorted_rows
from tests.llm.samples import (
    collect_and_check,
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    random_text,
    positions_to_spans,
)

small_alphabet_texts = st.lists(st.text("ab\0", max_size=90), min_size=1, max_size=5)


def brute_force(rows: list[tuple], span: int) -> dict[tuple, tuple[list[dict], bytes]]:
    def get_substrings(
        doc_id: int | None, text: str | None
    ) -> list[tuple[bytes, tuple]]:
        data = (text or "").encode()
        return [
            (data[i : i + span], (doc_id is None, doc_id or 0, i))
            for i in range(len(data) - span + 1)
        ]

    first_seen, expected = {}, {}
    for substring, position in (pair for row in rows for pair in get_substrings(*row)):
        first_seen[substring] = min(position, first_seen.get(substring, position))
    for row in rows:
        duplicate_starts = [
            position[2]
            for substring, position in get_substrings(*row)
            if first_seen[substring] < position
        ]
        removed_offsets = {
            i for start in duplicate_starts for i in range(start, start + span)
        }
        expected[row] = positions_to_spans(removed_offsets), bytes(
            byte
            for i, byte in enumerate((row[1] or "").encode())
            if i not in removed_offsets
        )
    return expected


def assert_matches_brute_force(spark, rows: list[tuple], span: int) -> None:
    actual = collect_and_check(
        remove_duplicate_substrings(
            make_documents_df(spark, rows).selectExpr("*", "1 AS Kept"), span
        )
    )
    assert len(actual) == len(rows)
    assert {
        (row["doc_id"], row["text"]): (row["removed"], row["kept"]) for row in actual
    } == brute_force(rows, span)


@given(small_alphabet_texts, st.integers(3, 40))
@settings(deadline=None)
def test_every_window_contains_closing_trigger_of_its_first_phrase(strings, span):
    texts = Texts.of(pa.array(strings))
    for row, start, end, is_closed in zip(*PrefixFreeParser(span).parse(texts)):
        assert (
            end - start <= span if is_closed else texts.offsets[row + 1] - start < span
        )


@given(small_alphabet_texts, st.integers(3, 24))
@settings(deadline=None)
def test_sort_suffixes_returns_lexicographic_order(strings, span):
    parser = PrefixFreeParser(span)
    text = "".join(strings * 3).encode() + b"b" * span
    _, starts, ends, _ = parser.parse(Texts.of(pa.array([text])))
    excerpts = [
        text[start : end - parser.trigger - 1 + span]
        for start, end in zip(starts, ends)
    ]
    excerpts = [excerpt for excerpt in excerpts if len(excerpt) >= span]
    rows, offsets, differs_from_previous = parser.sort_suffixes(
        Texts.of(pa.array(excerpts))
    )
    sorted_substrings = [excerpts[row][i : i + span] for row, i in zip(rows, offsets)]
    assert sorted_substrings == sorted(
        text[i : i + span] for i in range(len(text) - span + 1)
    )
    assert np.array_equal(
        differs_from_previous,
        [
            i == 0 or sorted_substrings[i - 1] != substring
            for i, substring in enumerate(sorted_substrings)
        ],
    )


def test_matches_brute_force_on_duplicates_shared_passages_and_edge_cases(
    spark, either_route
):
    original = random_text(1, 300)
    passage = random_text(2, 60)
    rows = [
        (10, original),
        (3, original),
        (20, "x" * 5000),
        (21, "ab" * 300),
        (22, "short"),
        (23, "short"),
    ]
    rows += [(30 + i, replace_random_words(original, i, 3)) for i in range(25)]
    rows += [
        (100 + i, f"{random_text(i + 10, i)} {passage} {random_text(i + 50, 9)}")
        for i in range(30)
    ]
    rows += [
        (200 + size, f"{random_text(3, 40).encode().hex()[:size]}!")
        for size in (99, 100, 101, 102)
    ]
    assert_matches_brute_force(
        spark, [*rows, (9008, passage), (None, passage), *edge_case_rows()], 100
    )


@pytest.mark.parametrize("span", [3, 17])
def test_matches_brute_force_with_small_alphabet_and_small_batches(
    spark, configure, span
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(span)
    rows = [
        (i, "".join(rng.choices("aab\0é", k=rng.randrange(400)))) for i in range(40)
    ]
    assert_matches_brute_force(
        spark, rows + [(50 + i, text[i:]) for i, text in rows[:9]], span
    )


def test_removal_can_split_a_multibyte_character(spark):
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, [(1, "abcé"), (2, "abcè!")]), 4
    ).where("doc_id = 2")
    assert tuple(result_df.select("kept", kept_text()).first()) == (b"\xa8!", "�!")


def test_empty_input(spark):
    assert (
        collect_and_check(remove_duplicate_substrings(make_documents_df(spark, [])))
        == []
    )


def test_job_matches_brute_force_on_sample_data_and_shuffles_texts_once(
    spark, small_dir, sample_texts
):
    expected = []
    for (doc_id, text), (removed_spans, kept_bytes) in brute_force(
        sample_texts, 100
    ).items():
        n_bytes = len(text.encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(removed_spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    result_df = jobs.repeated_strings(spark, small_dir)
    assert collect_sorted_rows(result_df) == sorted(expected, key=repr)
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan parquet [doc_id") == 1
