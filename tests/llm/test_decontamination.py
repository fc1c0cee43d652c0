"""Test benchmark contamination detection against a brute-force sliding-window lookup over every document."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwatch.llm import jobs, wu_manber
from cohortwatch.llm.batches import Texts, uint64_view
from cohortwatch.llm.decontamination import (
    SHARD_BYTES,
    decontaminate,
    find_contamination,
)
from tests.comparing import collect_sorted_rows
from tests.llm.samples import (
    collect_and_check,
    make_documents_df,
    edge_case_rows,
    random_text,
    positions_to_spans,
    run_reference_query,
)


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force(text: str | None, items: list[tuple]) -> dict:
    ngram_index = {}
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        for i in range(max(len(item_words) - 12, bool(item_words))):
            ngram_index.setdefault(item_words[i : i + 13], set()).add(
                "" if item_id is None else str(item_id)
            )
    for width in set(map(len, ngram_index)):
        for i in range(len(words) - width + 1):
            if words[i : i + width] in ngram_index:
                hit_positions.update(range(i, i + width))
                matched_ids |= ngram_index[words[i : i + width]]
    stats = {
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "contaminated": bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    }
    return {
        **stats,
        "hit_spans": positions_to_spans(hit_positions),
        "item_ids": sorted(matched_ids),
    }


def make_benchmark_df(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id bigint, text string")


@given(
    st.text("ab\0", max_size=1500),
    st.sets(st.text("ab\0", min_size=1, max_size=45), min_size=1, max_size=9),
)
@settings(deadline=None)
def test_search_finds_every_occurrence(filler, patterns):
    patterns = sorted(patterns)
    text = filler.join(patterns)
    pattern_batch = Texts.of(pa.array(patterns))
    pattern_arrays = (
        uint64_view(pattern_batch.data),
        pattern_batch.offsets[:-1],
        pattern_batch.lengths,
    )
    text_view = uint64_view(np.frombuffer(text.encode(), np.uint8))
    hits = [
        hits
        for tables in wu_manber.build_tables(*pattern_arrays)
        for hits in wu_manber.search(text_view, tables, *pattern_arrays)
    ]
    expected = [
        (pos, i)
        for pos in range(len(text))
        for i, pattern in enumerate(patterns)
        if text.startswith(pattern, pos)
    ]
    assert sorted(pair for batch in hits for pair in zip(*batch)) == expected


def test_candidate_count_is_bounded_for_patterns_with_shared_prefix():
    prefix = "answer the following question about the number "
    patterns = [
        prefix[:32],
        prefix + "9" * 600,
        prefix + "9" * 599 + "8",
        *(f"{prefix}{i}" for i in range(3000)),
    ]
    text = "".join(patterns[:3] + patterns[::97]) + prefix
    pattern_batch = Texts.of(pa.array(patterns))
    pattern_arrays = (
        uint64_view(pattern_batch.data),
        pattern_batch.offsets[:-1],
        pattern_batch.lengths,
    )
    text_view, [tables] = uint64_view(
        np.frombuffer(text.encode(), np.uint8)
    ), wu_manber.build_tables(*pattern_arrays)
    expected = sorted(
        (match.start(), i)
        for i, pattern in enumerate(patterns)
        for match in re.finditer(pattern, text)
    )
    assert (
        sorted(
            pair
            for batch in wu_manber.search(text_view, tables, *pattern_arrays)
            for pair in zip(*batch)
        )
        == expected
    )
    assert sum(
        len(positions) for positions, _ in wu_manber.find_candidates(text_view, tables)
    ) < 2 * len(expected)


def test_shared_instruction_matches_every_item_containing_it(spark):
    items = [(i, f"{random_text(1, 20)} {random_text(100 + i, 5)}") for i in range(300)]
    rows = [
        (1, random_text(1, 20)),
        (2, items[7][1]),
        (3, " ".join(items[9][1].split()[10:])),
        (4, random_text(1, 12)),
    ]
    actual = collect_and_check(
        find_contamination(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        )
    )
    assert all(row | brute_force(row["text"], items) == row for row in actual)
    assert {row["doc_id"]: len(row["item_ids"]) for row in actual} == {
        1: 300,
        2: 300,
        3: 1,
        4: 0,
    }


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 8000])
def test_edge_case_items_match_brute_force_with_one_or_many_shards(spark, shard_bytes):
    item_text = random_text(1, 30)
    long_text = random_text(2, 2500)
    items = [
        (2, item_text),
        (10, item_text),
        (10, item_text),
        (3, long_text),
        (4, "Rare-Pair"),
        (5, "x"),
    ]
    items += [(None, "no id"), (6, None), (7, "?!")]
    rows = [
        (1, item_text),
        (2, item_text.replace(" ", " ,\n").replace("b", "B")),
        (3, random_text(1, 12)),
        (4, long_text),
        (5, "xx x x X"),
    ]
    rows += [
        (6, "rare"),
        (7, "pair; no  id rare pair"),
        (8, item_text.replace("é", "É")),
    ]
    rows += [
        (9 + n_extra, f"{random_text(1, 13)} {random_text(3, 247 + n_extra)}")
        for n_extra in (0, 1)
    ]
    df = make_documents_df(spark, rows + edge_case_rows()).selectExpr(
        "*", "'old' AS n_hit"
    )

    actual = collect_and_check(
        find_contamination(df, make_benchmark_df(spark, items), shard_bytes=shard_bytes)
    )

    assert len(actual) == len(rows + edge_case_rows())
    for row in actual:
        expected = brute_force(row["text"], items)
        assert {name: row[name] for name in expected} == expected
    assert {
        row["doc_id"]: row["contaminated"] for row in actual if row["doc_id"] in (9, 10)
    } == {9: True, 10: False}


def test_removes_only_contaminated_documents(spark):
    df = make_documents_df(
        spark, [(1, random_text(1, 40)), (2, random_text(2, 40)), (3, None)]
    ).selectExpr("*", "true AS contaminated")
    clean_df = decontaminate(df, make_benchmark_df(spark, [(1, random_text(1, 20))]))
    assert clean_df.columns == df.columns and sorted(
        row["doc_id"] for row in collect_and_check(clean_df)
    ) == [2, 3]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        collect_and_check(
            find_contamination(
                make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b")])
            )
        )
        == []
    )
    assert (
        find_contamination(
            make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        )
        .first()
        .n_hit
        == 0
    )


def test_job_matches_reference_query_on_sample_data(spark, small_dir):
    actual = collect_sorted_rows(jobs.benchmark_contamination(spark, small_dir))
    assert actual == run_reference_query("benchmark_contamination", small_dir) and any(
        row[-1] for row in actual
    )
