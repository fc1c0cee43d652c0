"""Test SimHash fingerprints, BK-trees and connected components against brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cohortwatch.llm import bk_trees, jobs
from cohortwatch.llm.simhash import (
    build_bucket_masks,
    drop_near_duplicates,
    with_components,
    with_fingerprints,
)
from tests.comparing import collect_sorted_rows
from tests.llm.samples import (
    collect_and_check,
    brute_force_components,
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    random_text,
    with_passthrough_columns,
)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def are_near(one: int, other: int) -> bool:
    return ((one ^ other) % 2**64).bit_count() <= 3


def clustered_fingerprints(rng: random.Random, n: int) -> list[int]:
    """Generate clustered fingerprints by flipping a few bits of earlier ones."""
    values = [rng.getrandbits(64) for _ in range(3)]
    while len(values) < n:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
    return values


def test_bk_tree_search_finds_exactly_the_nodes_within_radius():
    values = np.array(clustered_fingerprints(random.Random(1), 900), np.uint64)
    offsets = np.array([0, 1, 200, 900])
    tree_ids = np.repeat(np.arange(3), np.diff(offsets))
    parents, distances = bk_trees.build_bk_trees(values, offsets)
    assert len(set(zip(tree_ids, parents, distances))) == len(values)
    hit_batches = bk_trees.search(
        values, parents, distances, offsets, values, tree_ids, 3
    )
    actual = [pair for hits in hit_batches for pair in zip(*hits)]
    is_neighbor = (np.bitwise_count(values[:, None] ^ values) <= 3) & (
        tree_ids[:, None] == tree_ids
    )
    assert sorted(actual) == list(zip(*np.nonzero(is_neighbor)))


@pytest.mark.parametrize(
    ("n_fingerprints", "n_tables"), [(0, 1), (10**5, 4), (10**9, 10), (10**11, 20)]
)
def test_near_duplicates_share_a_bucket_at_every_corpus_size(n_fingerprints, n_tables):
    masks = build_bucket_masks(n_fingerprints, 3)
    rng = random.Random(2)
    bit_flips = [sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(3000)]
    assert len(masks) == n_tables and all(
        any(mask & bits == 0 for mask in masks) for bits in bit_flips
    )


@pytest.mark.parametrize("n_fingerprints", [900, 10_000, 300_000])
def test_bucket_sizes_are_close_to_target_tree_size(n_fingerprints):
    values = np.random.default_rng(4).integers(-(2**63), 2**63, n_fingerprints)
    for mask in build_bucket_masks(n_fingerprints, 3, tree_nodes=1024):
        bucket_sizes = np.unique(values & mask, return_counts=True)[1]
        assert 400 < bucket_sizes.min() and bucket_sizes.max() <= 1024


def test_fingerprints_match_reference_on_short_texts_ties_and_edge_cases(spark):
    rows = [
        (1, "One"),
        (2, "one TWO"),
        (3, "a b\x0bc d É"),
        (4, "a b c d"),
        (5, "a a a a a b"),
        *edge_case_rows(),
    ]
    actual = collect_and_check(
        with_fingerprints(
            make_documents_df(spark, rows).selectExpr("*", "'old' AS fingerprint")
        )
    )
    assert len(actual) == len(rows) and all(
        row["fingerprint"] % 2**64 == fingerprint(row["text"]) for row in actual
    )


def test_components_are_exact_when_buckets_are_sharded(spark, either_route):
    values = (
        np.array(clustered_fingerprints(random.Random(3), 400), np.uint64)
        .view(np.int64)
        .tolist()
    )
    rows = [
        *zip(random.Random(4).sample(range(400), 400), values),
        (None, values[7]),
        (None, 0),
        (5, -1),
        (5, -1),
    ]
    fingerprints_df = with_passthrough_columns(
        spark.createDataFrame([*rows, (999, None)], "doc_id bigint, fingerprint bigint")
    )
    components = brute_force_components({value for _, value in rows}, are_near)

    def get_component_id(value: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in rows
                if doc_id is not None and other in components[value]
            ),
            default=None,
        )

    actual = [
        (row["fingerprint"], row["component_id"])
        for row in collect_and_check(with_components(fingerprints_df, tree_nodes=8))
    ]
    assert sorted(actual, key=repr) == sorted(
        [(None, 999), *((value, get_component_id(value)) for _, value in rows)],
        key=repr,
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    long_text = random_text(1, 3000)
    rows = [
        (4, long_text),
        (2, replace_random_words(long_text, 1)),
        (None, long_text),
        (7, random_text(2, 80)),
        (8, random_text(2, 80)),
        *edge_case_rows(),
    ]
    documents_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    doc_ids = sorted(
        (row["doc_id"] for row in collect_and_check(deduplicated_df)), key=repr
    )
    assert doc_ids == [-5, 2, 7, 9001, 9004, 9005, 9007, 9008, 9008, None]


def test_empty_input(spark):
    assert collect_and_check(drop_near_duplicates(make_documents_df(spark, []))) == []
    assert (
        collect_and_check(
            with_components(with_fingerprints(make_documents_df(spark, [])))
        )
        == []
    )


def test_job_matches_brute_force_on_sample_data(spark, small_dir, sample_texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in sample_texts}
    components = brute_force_components(
        fingerprints,
        lambda one, other: are_near(fingerprints[one], fingerprints[other]),
    )
    expected = [
        (doc_id, f"{value:016x}", min(components[doc_id]))
        for doc_id, value in fingerprints.items()
    ]
    assert collect_sorted_rows(jobs.near_duplicate_groups(spark, small_dir)) == sorted(
        expected, key=repr
    )
