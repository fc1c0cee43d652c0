"""Test near-duplicate paragraph removal against brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cohortwatch.llm import jobs, paragraph_dedup
from cohortwatch.llm.batches import Texts
from cohortwatch.llm.collisions import find_hash_collisions
from cohortwatch.llm.minhash import Words, jaccard_matrix, tune_bands
from cohortwatch.llm.paragraph_dedup import MatchConfig, remove_repeated_paragraphs
from tests.comparing import collect_sorted_rows
from tests.llm.samples import (
    collect_and_check,
    brute_force_components,
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    random_text,
)


def shingles(text: str) -> frozenset:
    words = text.encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def similarity(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right)


def brute_force(rows: list[tuple]) -> dict[tuple, str | None]:
    def split_lines(doc_id: int | None, text: str | None) -> list[tuple[tuple, str]]:
        lines = (text or "").splitlines(keepends=True)
        starts = itertools.accumulate((len(line.encode()) for line in lines), initial=0)
        return [
            ((doc_id is None, doc_id or 0, start), line)
            for start, line in zip(starts, lines)
        ]

    first_seen = {}
    for position, line in sorted(
        pair for row in rows for pair in split_lines(*row) if len(pair[1].split()) >= 5
    ):
        first_seen.setdefault(shingles(line), position)
    components = brute_force_components(
        first_seen, lambda left, right: similarity(left, right) >= 0.8
    )

    def should_keep(position: tuple, line: str) -> bool:
        return len(line.split()) < 5 or position == min(
            first_seen[member] for member in components[shingles(line)]
        )

    return {
        row: row[1]
        and "".join(
            line for position, line in split_lines(*row) if should_keep(position, line)
        )
        for row in rows
    }


def test_tune_bands_picks_longest_bands_meeting_target_recall():
    banding = tune_bands(0.8, 0.99, 128)
    assert (
        banding == (16, 6)
        and banding.recall(0.8) >= 0.99
        and banding.recall(0.3) < 0.02
    )
    with pytest.raises(ValueError, match="cannot give a recall"):
        tune_bands(0.1, 0.999, 8)


def test_pairs_just_above_threshold_share_a_band_key():
    originals = [random_text(seed, 50) for seed in range(1000)]
    words = Words.of(
        Texts.of(
            pa.array(
                originals
                + [
                    replace_random_words(text, seed)
                    for seed, text in enumerate(originals)
                ]
            )
        )
    )
    keys = words.band_keys(*words.paragraphs(10), 5, MatchConfig().banding)
    assert (keys[:1000] == keys[1000:]).any(axis=1).mean() >= 0.985
    assert not (keys[:999] == keys[1:1000]).any()


def test_collisions_are_exactly_the_hashes_with_multiple_owners(spark):
    rng = random.Random(2)
    rows = [
        (i - 9, [-7] * (i % 2) + rng.sample(range(4000), i % 5)) for i in range(1000)
    ]
    hash_counts = Counter(value for _, hashes in rows for value in hashes)
    hashes_df = spark.createDataFrame(
        rows + rows[:300] + rows[4:5] * 500, "owner bigint, hashes array<bigint>"
    )
    expected = [
        (owner, value)
        for owner, hashes in rows
        for value in hashes
        if hash_counts[value] > 1
    ]
    assert collect_sorted_rows(
        find_hash_collisions(hashes_df, len(hash_counts))
    ) == sorted(expected, key=repr)


def test_jaccard_matrix_is_exact():
    texts = [
        replace_random_words(random_text(1, size), seed, 2)
        for size in (30, 6000)
        for seed in range(4)
    ]
    expected = [
        [similarity(shingles(left), shingles(right)) for right in texts]
        for left in texts
    ]
    encoded = [text.encode() for text in texts]
    assert np.array_equal(jaccard_matrix(encoded, encoded, 5), expected)


def test_matches_brute_force_on_clusters_chains_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(paragraph_dedup, "_BLOCK_BYTES", 20_000)
    common_paragraph = random_text(1, 60)
    chain = [random_text(2, 70)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step))
    rows = [
        (
            i,
            f"{random_text(i + 10, 20)}\n{replace_random_words(common_paragraph, i, i % 4)}\ntoo short to count",
        )
        for i in range(90)
    ]
    rows += [(200 - i, f"{variant}\n") for i, variant in enumerate(chain)]
    rows += [
        (300, f"{random_text(3, 15)}\n" * 3),
        (301, random_text(3, 15).replace(" ", " \t").replace("b", "B")),
    ]
    # Jaccard similarity is exactly 0.8 for documents 302 and 303, and just below that for 304 and 305.
    rows += [
        (302, random_text(4, 54)),
        (303, random_text(4, 44)),
        (304, random_text(5, 54)),
        (305, random_text(5, 43)),
    ]
    rows += [(9008, common_paragraph), (None, common_paragraph), *edge_case_rows()]
    config = MatchConfig(recall=0.999999, max_hashes=256, passage_words=None)

    actual = collect_and_check(
        remove_repeated_paragraphs(
            make_documents_df(spark, rows).selectExpr("*", "1 AS removed"), config
        )
    )

    assert len(actual) == len(rows)
    assert {
        (row["doc_id"], row["text"]): row["kept_text"] for row in actual
    } == brute_force(rows)
    removals_by_doc = {
        row["doc_id"]: (row["n_removed_paragraphs"], row["repeats_of"])
        for row in actual
    }
    assert [removals_by_doc[doc_id] for doc_id in (200, 300, 303, 305)] == [
        (1, [188]),
        (2, [300]),
        (1, [302]),
        (0, []),
    ]


def test_deduplicates_short_lines_with_at_least_one_shingle(spark):
    notices = "".join(f"{random_text(100 + size, size)}\n" for size in range(5, 10))
    rows = [(i, notices + random_text(i, 12)) for i in range(40)]
    # The first eight words of the longest notice cover four of its five shingles; the first seven cover only three.
    rows += [(40, random_text(109, 8)), (41, random_text(109, 7))]
    actual = collect_and_check(
        remove_repeated_paragraphs(make_documents_df(spark, rows))
    )
    expected = {i: (random_text(i, 12), 5) for i in range(1, 40)} | {
        0: (rows[0][1], 0),
        40: ("", 1),
        41: (rows[41][1], 0),
    }
    assert {
        row["doc_id"]: (row["kept_text"], row["n_removed_paragraphs"]) for row in actual
    } == expected
    assert all(
        len(row["kept_text"].encode()) + row["n_paragraph_bytes"]
        == len(row["text"].encode())
        for row in actual
    )


def test_job_removes_duplicate_passage_and_preserves_other_text(spark, tmp_path):
    rows = [
        (
            i,
            f"{random_text(i, 100)} {random_text(100 + i % 20, 50)} {random_text(i + 50, 100)}",
        )
        for i in range(40)
    ]
    make_documents_df(spark, [*rows, (40, None)]).select(
        "doc_id", "text"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    actual = {
        row.doc_id: row
        for row in jobs.repeated_paragraphs(spark, str(tmp_path)).collect()
    }
    assert all(
        actual[i].text == text and actual[i].n_removed == 0
        for i, text in [*rows[:20], (40, None)]
    )
    for i in range(20, 40):
        assert (
            actual[i].repeats_of == [i - 20]
            and actual[i].text == f"{random_text(i, 100)}  {random_text(i + 50, 100)}"
        )
        assert (
            actual[i].n_removed
            == actual[i].n_passage_bytes
            == len(random_text(100 + i % 20, 50).encode())
        )


def test_removes_exactly_the_50_grams_seen_in_any_earlier_document(spark, either_route):
    def get_ngrams(words: list[str], size: int) -> list[tuple]:
        return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]

    # Excerpts grow longer, so the first document containing an anchor rarely contains all of a later excerpt.
    rng = random.Random(1)
    source_words = [f"word{i}" for i in range(900)]
    rows = []
    for i in range(150):
        prefix, suffix = (
            [f"{side}{i}"] * rng.randrange(2) for side in ("before", "after")
        )
        words = [*prefix, *rng.choice(get_ngrams(source_words, 27 + i // 2)), *suffix]
        rows.append((i, "\n".join(words)))
    actual = collect_and_check(
        remove_repeated_paragraphs(make_documents_df(spark, [*rows, rows[-1]]))
    )

    assert len(actual) == len(rows) + 1
    for row in actual:
        words = row["text"].split()
        seen_ngrams = {
            ngram
            for _, text in rows[: row["doc_id"]]
            for ngram in get_ngrams(text.split(), 50)
        }
        duplicate_words = {
            word
            for ngram in get_ngrams(words, 50)
            if ngram in seen_ngrams
            for word in ngram
        }
        assert row["kept_text"].split() == [
            word for word in words if word not in duplicate_words
        ]


def test_passage_shared_by_all_documents_is_kept_only_in_first(spark, tight_limits):
    rows = [
        (i, f"{random_text(i, 70)} {random_text(100, 55)} {random_text(i + 200, 70)}")
        for i in range(60)
    ]
    actual = collect_and_check(
        remove_repeated_paragraphs(make_documents_df(spark, rows))
    )
    # Documents 6 and 59 happen to have the same word next to the passage, so their shared span is one word longer.
    assert {row["doc_id"]: row["repeats_of"] for row in actual} == dict.fromkeys(
        range(60), [0]
    ) | {0: [], 59: [0, 6]}
    expected_word_counts = dict.fromkeys(range(60), 140) | {0: 195, 59: 139}
    assert {
        row["doc_id"]: len(row["kept_text"].split()) for row in actual
    } == expected_word_counts


def test_empty_input(spark):
    assert (
        collect_and_check(remove_repeated_paragraphs(make_documents_df(spark, [])))
        == []
    )
