"""Test chunked token counts against whole-text counts from the tokenizer libraries, using synthetic text."""

import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortwatch.llm import jobs, token_counts
from cohortwatch.llm.pieces import DEFAULT_MODEL
from cohortwatch.llm.token_counts import with_token_counts
from cohortwatch.llm.tokens import DEFAULT_VOCABULARY, resolve_vocabulary_path
from tests.comparing import collect_sorted_rows
from tests.llm.samples import (
    collect_and_check,
    make_documents_df,
    edge_case_rows,
    random_text,
)

FRAGMENTS = [
    *"   \n\n\t\r\0.,'!é語▁１ 　🤒",
    *"the ing Wort 's 'll 're 2024 <s> </s> <| |> <|endoftext|> <|endoftext|>".split(),
    *(" " * 70, "ab" * 150, "7" * 90, "語" * 60, "=" * 400),
]


def make_reference_counter(name: str):
    path = str(resolve_vocabulary_path(None, name))
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture
def encoded(monkeypatch) -> list[tuple[int, int]]:
    """Record the overlap and chunk count of each encoding pass."""
    passes, original_encode = [], token_counts._encode

    def spy_encode(chunks_df, new_reader, overlap, n_tasks):
        passes.append((overlap, chunks_df.selectExpr("sum(size(chunks))").first()[0]))
        return original_encode(chunks_df, new_reader, overlap, n_tasks)

    monkeypatch.setattr(token_counts, "_encode", spy_encode)
    return passes


@pytest.mark.parametrize(
    ("name", "chunk_bytes", "overlap_bytes"),
    [
        (DEFAULT_VOCABULARY, 101, 48),
        (DEFAULT_VOCABULARY, 3, 3),
        (DEFAULT_MODEL, 67, 16),
        ("word_bpe_49k.json", 67, 16),
    ],
)
def test_counts_match_reference_on_random_and_edge_case_texts(
    spark, name, chunk_bytes, overlap_bytes
):
    rng = random.Random(5)
    count_tokens = make_reference_counter(name)
    weights = [1 if len(fragment) > 20 else 12 for fragment in FRAGMENTS]
    rows = [
        (doc_id, "".join(rng.choices(FRAGMENTS, weights, k=rng.randrange(400))))
        for doc_id in range(200)
    ]
    rows += edge_case_rows()
    if chunk_bytes < 10:
        rows = [(doc_id, text and text[:60]) for doc_id, text in rows]
    documents_df = make_documents_df(spark, rows).selectExpr(
        "*", "'old' AS N_Tokens", "1 AS row_key"
    )
    result_rows = collect_and_check(
        with_token_counts(
            documents_df,
            resolve_vocabulary_path(None, name),
            chunk_bytes,
            overlap_bytes,
        )
    )
    actual = Counter(
        (row["doc_id"], row["text"], row["n_bytes"], row["n_tokens"])
        for row in result_rows
    )
    assert actual == Counter(
        (doc_id, text, len((text or "").encode()), count_tokens(text))
        for doc_id, text in rows
    )


def test_reencodes_only_chunks_at_boundaries_that_fail_to_merge(spark, encoded):
    def pad_text(text: str, n_bytes: int) -> str:
        return (text + " some words" * 2000)[:n_bytes]

    # One word spans the initial overlap at the 4,000-byte boundary; another spans the whole chunk starting at 20,000.
    text = pad_text(
        pad_text(pad_text("", 3990) + "x" * 300, 19_990) + "y" * 4100, 40_000
    )
    result_df = with_token_counts(
        make_documents_df(spark, [(1, text)]), chunk_bytes=4000, overlap_bytes=64
    )
    assert result_df.first().n_tokens == make_reference_counter(DEFAULT_VOCABULARY)(
        text
    )
    assert encoded == [(64, 10), (1024, 5), (4000, 2), (4000, 1)]


def test_counts_large_text_in_one_pass(spark, encoded):
    text = random_text(1, 300_000)
    assert with_token_counts(
        make_documents_df(spark, [(1, text)])
    ).first().n_tokens == make_reference_counter(DEFAULT_VOCABULARY)(text)
    assert len(encoded) == 1 and encoded[0][1] > 50


def test_handles_empty_input(spark):
    assert collect_and_check(with_token_counts(make_documents_df(spark, []))) == []


def test_rejects_overlap_larger_than_chunk(spark):
    with pytest.raises(ValueError, match="overlap"):
        with_token_counts(
            make_documents_df(spark, []), chunk_bytes=10, overlap_bytes=11
        )


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    count_tokens = make_reference_counter(DEFAULT_VOCABULARY)
    documents_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    expected = [
        (row.doc_id, len(row.text.encode()), n := count_tokens(row.text), n > 512)
        for row in documents_df.collect()
    ]
    assert collect_sorted_rows(jobs.document_lengths(spark, sample_dir)) == sorted(
        expected, key=repr
    )
    assert max(n_bytes for _, n_bytes, *_ in expected) > token_counts.CHUNK_BYTES
