"""Test quotient filters and phrase ranking against brute-force counts. All texts are synthetic."""

import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwatch.llm import jobs, ngram_counts
from cohortwatch.llm.collocations import mine_collocations, rank_phrases
from cohortwatch.llm.ngram_counts import NgramCounts, count_ngrams
from cohortwatch.llm.quotient_filters import Counts, KeySpace
from tests.comparing import collect_sorted_rows
from tests.llm.samples import (
    edge_case_rows,
    run_reference_query,
    with_passthrough_columns,
)

WORDS = "new york New YORK city of of the the the É é ～ 🤒 a-b \0   x x x".split(" ")
SEPARATORS = [
    *" " * 24,
    "\t",
    "  ",
    ". ",
    ",",
    ";",
    ":",
    "!",
    "?",
    "\n",
    "\v",
    "\f",
    "\r",
]


def brute_force(
    rows, top_k=None, max_words=3, min_count=10, nested_percent=50
) -> list[tuple]:
    counts = Counter()
    word_totals = Counter()
    ranked = []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            word_totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, tuple(words[i : i + size]))
                    for i in range(len(words) - size + 1)
                )
    candidates = {
        key: freq
        for key, freq in counts.items()
        if len(key[1]) > 1 and freq >= min_count
    }
    nested = {
        (lang, words[start : start + size])
        for (lang, words), freq in candidates.items()
        for size in range(2, len(words))
        for start in range(len(words) - size + 1)
        if 100 * freq >= nested_percent * counts[lang, words[start : start + size]]
    }
    for lang, n_words in word_totals.items():
        scored = []
        for words, freq in (
            (key[1], freq)
            for key, freq in candidates.items()
            if key[0] == lang and key not in nested
        ):
            split_counts = [
                (counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            left, right = min(
                split_counts,
                key=lambda pair: 10**6 * freq * freq // (pair[0] * pair[1]),
            )
            scored.append(
                (
                    " ".join(words),
                    freq,
                    left,
                    right,
                    n_words,
                    10**6 * freq * freq // (left * right),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [
            (lang, rank, *row) for rank, row in enumerate(scored[:top_k], start=1)
        ]
    return sorted(ranked, key=repr)


def make_corpus_df(spark, rows):
    return with_passthrough_columns(
        spark.createDataFrame(rows, "lang string, text string").repartition(3)
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(7)

    def generate_text() -> str:
        return "".join(
            rng.choice(WORDS) + rng.choice(SEPARATORS) for _ in range(rng.randrange(60))
        ).strip(" ")

    rows = [
        (rng.choice(["en", "en", "de", "und", None, ""]), generate_text())
        for _ in range(500)
    ]
    rows += [("en", f"rare{i} hong kong. tie {'～🤒'[i % 2]}") for i in range(40)]
    rows += [
        ("fr", "la " * 13),
        ("it", "once only"),
        *[("es", "uno"), ("es", "dos")] * 20,
    ]
    return rows + [("en", text) for _, text in edge_case_rows()]


@given(
    st.data(),
    st.integers(2, 5),
    st.sampled_from([1, 2, 7, 16, 21, 22, 32, 33, 62]),
    st.integers(0, 12),
)
@settings(deadline=None)
def test_merged_filters_preserve_all_keys_and_counts(
    data, n_words, id_bits, prefix_bits
):
    id_strategy = st.integers(0, 2**id_bits - 1)
    key_pool = data.draw(
        st.lists(st.tuples(*[id_strategy] * n_words), min_size=1, max_size=40)
    )
    shards = data.draw(
        st.lists(
            st.lists(st.sampled_from(key_pool), min_size=1), min_size=1, max_size=4
        )
    )
    key_space = KeySpace(n_words, id_bits)
    weight = data.draw(st.sampled_from([1, 127, 128, 2**50]))
    shard_counts = (key_space.count(np.array(shard).T) for shard in shards)
    filters = [
        qf
        for keys, counts in shard_counts
        for qf in key_space.filters(Counts(keys, counts * weight), prefix_bits)
    ]
    actual = []
    for prefix in {qf.prefix for qf in filters}:
        keys, counts = key_space.merge(qf for qf in filters if qf.prefix == prefix)
        actual += zip(map(tuple, key_space.ids_of(keys).tolist()), counts.tolist())
    assert sorted(actual) == sorted(
        (key, n * weight) for key, n in Counter(sum(shards, [])).items()
    )


@pytest.mark.parametrize(("id_bits", "most_bytes"), [(18, 5.7), (30, 10.7)])
def test_filters_are_compact_and_balanced_when_all_phrases_share_two_words(
    id_bits, most_bytes
):
    key_space = KeySpace(3, id_bits)
    word_ids = np.arange(200_000)
    filters = list(
        key_space.filters(
            key_space.count([np.ones_like(word_ids), np.ones_like(word_ids), word_ids]),
            4,
        )
    )
    sizes = [
        sum(len(field) for field in qf if isinstance(field, bytes)) for qf in filters
    ]
    assert (
        len(sizes) == 16
        and max(sizes) < 1.1 * min(sizes)
        and sum(sizes) < most_bytes * len(word_ids)
    )


def test_ranks_match_brute_force_on_edge_case_texts(spark, rows, either_route):
    expected = brute_force(rows)
    assert (
        collect_sorted_rows(mine_collocations(make_corpus_df(spark, rows))) == expected
    )
    assert {row[0] for row in expected} == {"en", "de", "und", "", "fr"}


def test_multilevel_merge_of_small_blocks_preserves_counts(spark, rows):
    counts = count_ngrams(
        make_corpus_df(spark, rows),
        max_words=4,
        min_count=3,
        block_bytes=2000,
        fan_out_bits=1,
    )
    assert collect_sorted_rows(rank_phrases(counts, 40, 30)) == brute_force(
        rows, 40, max_words=4, min_count=3, nested_percent=30
    )


@pytest.mark.parametrize(("block_bytes", "max_words"), [(3, 4), (25, 2)])
def test_phrase_spanning_block_boundaries_is_counted_once(
    spark, rows, block_bytes, max_words
):
    rows = [
        *rows[:12],
        ("en", "la " * 40),
        ("en", f"far{' ' * 90}apart {'w' * 90} on.{' ' * 30}new"),
        (None, None),
    ]
    counts = count_ngrams(
        make_corpus_df(spark, rows), max_words, min_count=1, block_bytes=block_bytes
    )
    assert collect_sorted_rows(rank_phrases(counts, None, 101)) == brute_force(
        rows, None, max_words, 1, nested_percent=101
    )


def test_block_size_is_bounded_for_long_text_without_punctuation(monkeypatch):
    monkeypatch.setattr(
        ngram_counts.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    batch = pa.record_batch({"lang": ["en"], "text": [b"on and " * 100_000]})
    blocks = pa.Table.from_batches(ngram_counts._encode_blocks(7000, 3, iter([batch])))
    n_codes = [len(packed) // 4 for packed in blocks["codes"].drop_null().to_pylist()]
    assert len(n_codes) == 100 and max(n_codes) <= 2003


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 10**15 + 1
    left = 10**15 + 1
    right = 10**15 + 2
    words = [(1, "en", "a", left), (2, "en", "b", right)]
    counts = NgramCounts(
        spark.createDataFrame([("en", 10**16)], "lang string, n bigint"),
        spark.createDataFrame(words, "id bigint, lang string, word string, n bigint"),
        spark.createDataFrame([([1, 2], freq)], "ids array<bigint>, n bigint"),
    )
    assert collect_sorted_rows(rank_phrases(counts)) == [
        ("en", 1, "a b", freq, left, right, 10**16, 999_999)
    ]


@pytest.mark.parametrize("few", [[], [(None, None), ("en", ""), ("en", " .")]])
def test_corpus_without_words_returns_no_rows(spark, few):
    assert mine_collocations(make_corpus_df(spark, few), top=5).collect() == []


def test_job_matches_reference_query_on_sample_data(spark, sample_dir):
    expected = run_reference_query("top_collocations", sample_dir)
    assert (
        collect_sorted_rows(jobs.top_collocations(spark, sample_dir)) == expected
        and len(expected) > 1000
    )
