"""Test bin packing against item-by-item reference implementations, and packed pieces against the tokenizer."""

import functools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwatch.llm import jobs, tokens
from cohortwatch.llm.batches import Texts
from cohortwatch.llm.bin_plans import (
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from cohortwatch.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from tests.comparing import collect_sorted_rows
from tests.llm.samples import (
    collect_and_check,
    make_documents_df,
    edge_case_rows,
    random_text,
    with_passthrough_columns,
)

FRAGMENTS = [
    *"ab Z.,\n\t'9éàí×ßЖλ語  　\x85\0\x1f",
    "'s",
    " the",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return tokens.load_tokenizer(tokens.read_vocabulary())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return tokens.Encoder(tokenizer)


def min_bin_count(sizes: list[int], capacity: int) -> int:
    @functools.cache
    def count_extra_bins(remaining: tuple[int, ...], free_space: int) -> int:
        options = [
            (size, remaining[:i] + remaining[i + 1 :])
            for i, size in enumerate(remaining)
        ]
        new_bin_counts = [
            1 + count_extra_bins(others, capacity - size)
            for size, others in options
            if size > free_space
        ]
        counts = new_bin_counts + [
            count_extra_bins(others, free_space - size)
            for size, others in options
            if size <= free_space
        ]
        return min(counts, default=0)

    return count_extra_bins(tuple(sorted(sizes)), 0)


def assert_gapless(pieces: list[dict], capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(st.lists(st.integers(3, 22), max_size=9))
@settings(deadline=None, max_examples=400)
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed_bins, remaining = reduce_by_dominance(Counter(sizes), 30)
    assert sum(bins.count for bins in fixed_bins) + min_bin_count(
        list(remaining.elements()), 30
    ) == min_bin_count(sizes, 30)


def test_dominance_reduction_packs_single_items_pairs_and_triples():
    fixed_bins, remaining = reduce_by_dominance(
        {100: 10**12, 73: 2, 27: 2, 40: 1, 33: 1, 26: 1}, 100
    )
    assert not remaining and [(bins.runs, bins.count) for bins in fixed_bins] == [
        (((100, 1),), 10**12),
        (((73, 1), (27, 1)), 2),
        (((40, 1), (33, 1), (26, 1)), 1),
    ]


@given(st.lists(st.integers(1, 20), max_size=80))
@settings(deadline=None)
def test_histogram_best_fit_matches_item_by_item_best_fit(sizes):
    free_spaces = []
    for size in sorted(sizes, reverse=True):
        free_space = min(
            (free_space for free_space in free_spaces if free_space >= size), default=20
        )
        if free_space < 20:
            free_spaces.remove(free_space)
        free_spaces.append(free_space - size)
    packed_bins = best_fit_decreasing(Counter(sizes), 20)
    assert sorted(
        bins.room for bins in packed_bins for _ in range(bins.count)
    ) == sorted(free_spaces)
    plan = plan_bins(Counter(sizes), 20)
    assert sorted(
        size for bins in plan for size, n in bins.runs for _ in range(n * bins.count)
    ) == sorted(sizes)


@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(Texts.of(pa.array(texts)))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_sequences_contain_every_token_exactly_once(spark, tokenizer, either_route):
    rows = [
        *((i, random_text(i, i % 45)) for i in range(150)),
        *((200 + i, " a" * (62 + i % 4)) for i in range(40)),
    ]
    expected = Counter()
    for doc_id, text in rows + edge_case_rows():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)):
            expected[doc_id, piece, tuple(ids[max(0, end - 64) : end])] += 1

    packed_df = pack_pieces(
        with_passthrough_columns(
            chunk_documents(make_documents_df(spark, rows + edge_case_rows()), 64)
        ),
        64,
    )

    n_sequences = assert_gapless(collect_and_check(packed_df), 64)
    actual = Counter()
    for _, data, segments in assemble_sequences(packed_df).collect():
        ids = np.frombuffer(data, "<u4").tolist()
        actual.update(
            (doc_id, piece, tuple(ids[offset : offset + length]))
            for offset, length, doc_id, piece in segments
        )
    assert actual == expected
    assert n_sequences <= 1.005 * sum(len(ids) for *_, ids in expected.elements()) / 64


def test_pieces_with_null_or_oversized_length_are_unassigned(spark):
    rows = [(1, 0, None, 7), (2, 0, 9, 7), (3, 0, 8, 7)]
    pieces_df = spark.createDataFrame(
        rows, "doc_id int, piece int, length int, offset int"
    )
    assert collect_sorted_rows(pack_pieces(pieces_df, 8)) == [
        (1, 0, None, None, None),
        (2, 0, 9, None, None),
        (3, 0, 8, 0, 0),
    ]


def test_empty_input(spark):
    assert jobs.place_documents(make_documents_df(spark, [])).collect() == []


def test_job_packs_sample_data_independently_of_partitioning(
    spark, small_dir, sample_texts, tokenizer
):
    packed_df = jobs.packed_pieces(spark, small_dir)
    pieces = packed_df.toArrow().to_pylist()
    assert_gapless(pieces, 1024)
    ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for doc_id, text in sample_texts
    }
    assert sum(piece["length"] for piece in pieces) == sum(map(len, ids.values()))
    assert all(
        zlib.crc32(ids[piece["doc_id"]][piece["start"] :][: piece["length"]])
        == piece["ids_crc32"]
        for piece in pieces
    )
    assert collect_sorted_rows(
        jobs.place_documents(make_documents_df(spark, sample_texts[::-1], 5))
    ) == collect_sorted_rows(packed_df)
