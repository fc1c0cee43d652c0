"""Test token alignment against both tokenizer libraries and a brute-force pairwise reference, using synthetic text."""

import hashlib
import itertools
import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortwatch import limits
from cohortwatch.llm import jobs, token_alignment, token_links
from cohortwatch.llm.pieces import load_processor, read_model
from cohortwatch.llm.token_alignment import (
    align_tokens,
    label_groups,
    find_overlapping_tokens,
)
from cohortwatch.llm.token_links import SCORE_COLUMNS, TokenLinks
from cohortwatch.llm.tokens import load_tokenizer, read_vocabulary, get_token_bytes
from cohortwatch.sources.workspace import stage
from tests.comparing import collect_sorted_rows
from tests.llm.samples import (
    collect_and_check,
    make_documents_df,
    edge_case_rows,
    random_text,
)

FRAGMENTS = [
    *"  \n\t\r\0.,'é語１ 　🤒�",
    *"the ing Wort 's 'll 2024 <s> </s> <unk> <0x41> <|endoftext|>".split(),
]


@cache
def libraries():
    tokenizer = load_tokenizer(read_vocabulary())
    tokenizer.encode_special_tokens = True
    return (
        tokenizer,
        get_token_bytes(tokenizer).to_pylist(),
        load_processor(read_model()),
    )


def reference_alignment(text: str | None) -> dict:
    tokenizer, bytes_by_id, processor = libraries()

    def get_piece_bytes(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    ids = {
        "a": tokenizer.encode(f" {text}", add_special_tokens=False).ids,
        "b": processor.encode(text or ""),
    }
    token_bytes = {
        "a": [bytes_by_id[token_id] for token_id in ids["a"]],
        "b": list(map(get_piece_bytes, ids["b"])),
    }
    if not text or any(
        b"".join(tokens) != f" {text}".encode() for tokens in token_bytes.values()
    ):
        return {side: {"ids": [], "ends": [], "groups": []} for side in "ab"}
    ends = {
        side: list(itertools.accumulate(map(len, token_bytes[side]))) for side in "ab"
    }
    shared_ends = set(ends["a"]) & set(ends["b"])
    groups = {
        side: list(
            itertools.accumulate(
                (end in shared_ends for end in ends[side][:-1]), initial=0
            )
        )
        for side in "ab"
    }
    return {
        side: {"ids": ids[side], "ends": ends[side], "groups": groups[side]}
        for side in "ab"
    }


def reference_scores(texts: list[str | None]) -> tuple[list[tuple], Counter]:
    def group_tokens(side: dict) -> list[list[tuple]]:
        tokens = zip(side["groups"], side["ids"], [0, *side["ends"]], side["ends"])
        return [
            [token[1:] for token in group]
            for _, group in itertools.groupby(tokens, lambda token: token[0])
        ]

    groups_by_doc = [
        list(zip(*map(group_tokens, reference_alignment(text).values()), strict=True))
        for text in texts
    ]
    links_by_doc = [
        [
            (a[0], b[0])
            for group in groups
            for a, b in itertools.product(*group)
            if a[1] < b[2] and b[1] < a[2]
        ]
        for groups in groups_by_doc
    ]
    counts = Counter(pair for links in links_by_doc for pair in set(links))
    max_counts = Counter()
    scores = []
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for groups, links in zip(groups_by_doc, links_by_doc):
        serialized = ";".join(
            "|".join(",".join(str(token[0]) for token in side) for side in group)
            for group in groups
        )
        sizes = (sum(len(group[side]) for group in groups) for side in (0, 1))
        weights = sum(counts[pair] == max_counts[pair[0]] for pair in links), sum(
            counts[pair] for pair in links
        )
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        scores.append((*sizes, len(groups), len(links), *weights, digest))
    return scores, counts


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(400)]
    texts += [
        " ",
        "a ",
        "a  ",
        "  a",
        "a▁b",
        "▁",
        "a" * 5000,
        " " * 300,
        random_text(1, 60_000),
        *[random_text(2, 30)] * 150,
    ]
    return [*enumerate(texts), *edge_case_rows()]


@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_groups_end_at_shared_boundaries_and_links_cover_all_overlaps(
    a_boundaries, b_boundaries
):
    a, b = ([*sorted(boundaries), 61] for boundaries in (a_boundaries, b_boundaries))
    for ends, groups in zip((a, b), label_groups(np.array(a), np.array(b))):
        assert groups.tolist() == [
            sum(boundary < end for boundary in a_boundaries & b_boundaries)
            for end in ends
        ]
    spans = [list(enumerate(itertools.pairwise([0, *ends]))) for ends in (a, b)]
    expected = [
        (i, j)
        for (i, a_span), (j, b_span) in itertools.product(*spans)
        if a_span[0] < b_span[1] and b_span[0] < a_span[1]
    ]
    assert list(zip(*find_overlapping_tokens(np.array(a), np.array(b)))) == expected


def test_million_staggered_tokens_form_one_group():
    a = np.append(np.arange(1, 10**6, 2), 10**6)
    b = np.arange(2, 10**6 + 1, 2)
    assert [set(groups.tolist()) for groups in label_groups(a, b)] == [{0}, {0}]


def test_alignment_matches_reference_on_random_and_edge_case_texts(spark, rows):
    aligned_rows = collect_and_check(
        align_tokens(make_documents_df(spark, rows).selectExpr("*", "1 AS alignment"))
    )
    assert len(aligned_rows) == len(rows) and all(
        row["alignment"] == reference_alignment(row["text"]) for row in aligned_rows
    )
    assert {
        row["text"] for row in aligned_rows if not row["alignment"]["a"]["ids"]
    } == {None, "", "a▁b", "▁"}


@pytest.mark.parametrize(
    "broadcast_bytes", [limits.MAX_BROADCAST_BYTES.default, 3000, -1]
)
def test_scores_are_independent_of_broadcast_threshold(
    spark, rows, configure, broadcast_bytes
):
    configure({limits.MAX_BROADCAST_BYTES.setting: str(broadcast_bytes)})
    links = TokenLinks(
        align_tokens(
            make_documents_df(spark, rows).selectExpr(
                "*", "1 AS N_best", "2 AS pairs", "3 AS own_0"
            )
        )
    )
    scores, counts = reference_scores([text for _, text in rows])
    actual = [
        tuple(row[name] for name in ("doc_id", "text", *SCORE_COLUMNS))
        for row in collect_and_check(links.scores())
    ]
    assert Counter(actual) == Counter(
        (*row, *doc_scores) for row, doc_scores in zip(rows, scores)
    )
    assert {
        (row.a_id, row.b_id): row.n_documents for row in links.counts.collect()
    } == counts


def test_chunked_alignment_and_scoring_match_whole_text_reference(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(token_alignment, "SLICE_BYTES", 12)
    monkeypatch.setattr(token_alignment, "_ALIGNED_BYTES", 7)
    monkeypatch.setattr(token_links, "_TOKENS_AT_ONCE", 3)
    # In the last text, exactly one chunk fails to round-trip through tokenization.
    texts = [
        *(text for _, text in rows[:410] if len(text) < 6000),
        None,
        f"{random_text(3, 20)} a▁b {random_text(4, 20)}",
    ]
    aligned_df = stage(align_tokens(make_documents_df(spark, enumerate(texts))))
    assert all(
        row["alignment"] == reference_alignment(row["text"])
        for row in collect_and_check(aligned_df)
    )
    scores_df = TokenLinks(aligned_df.select("doc_id", "alignment")).scores()
    assert sorted(collect_sorted_rows(scores_df)) == [
        (doc_id, *doc_scores)
        for doc_id, doc_scores in enumerate(reference_scores(texts)[0])
    ]


def test_scores_stored_alignments_and_treats_null_as_empty(spark):
    stored_df = stage(
        align_tokens(
            make_documents_df(spark, [(1, "Some words"), (2, "Others")])
        ).select("doc_id", "alignment")
    )
    scores_df = TokenLinks(
        stored_df.selectExpr("doc_id", "IF(doc_id = 1, alignment, NULL) AS alignment")
    ).scores()
    assert collect_sorted_rows(scores_df) == [
        (doc_id, *doc_scores)
        for doc_id, doc_scores in enumerate(
            reference_scores(["Some words", None])[0], start=1
        )
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_tokens(spark, texts):
    scores = collect_and_check(
        TokenLinks(align_tokens(make_documents_df(spark, enumerate(texts)))).scores()
    )
    assert [[row[name] for name in SCORE_COLUMNS] for row in scores] == [
        [0, 0, 0, 0, 0, 0, ""]
    ] * len(texts)


def test_job_matches_reference_on_sample_data(spark, small_dir, sample_texts):
    ids, texts = zip(*sample_texts)
    expected = [
        (doc_id, *scores) for doc_id, scores in zip(ids, reference_scores(texts)[0])
    ]
    assert collect_sorted_rows(jobs.tokenizer_agreement(spark, small_dir)) == sorted(
        expected, key=repr
    )
