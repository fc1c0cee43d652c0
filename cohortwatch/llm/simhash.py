"""Near-duplicate detection using SimHash fingerprints and BK-trees.

Exact duplicates share a fingerprint, so only distinct fingerprints are searched. Fingerprints within a small
Hamming distance match exactly on some blocks of bits. Just enough bits from those blocks are used to partition
the fingerprints into buckets (the ``cell`` column) of about one tree each, so a query need not search every tree
in the corpus; within a bucket, the tree prunes the search. An oversized bucket is split into shards with one tree
each, and those trees are broadcast to the bucket's other members. The search has no false negatives.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortwatch.llm import bk_trees
from cohortwatch.llm.batches import Texts, to_struct_array, union_sets
from cohortwatch.llm.frames import text_bytes, make_text_udf, with_fields
from cohortwatch.operators.graphs import connected_components
from cohortwatch.operators.skew import broadcast_if_small, skew_aware_join
from cohortwatch.sources.workspace import checkpoint, stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TREE_NODES = 1024

_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 65_536

# Fingerprints are split into more blocks, at the cost of more tables, until a bucket is expected to fit in one tree.
_MAX_BLOCKS_PER_KEY = 3


def with_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add the 64-bit SimHash ``fingerprint`` of each ``text``, as a signed bigint.

    Text is ASCII-lowercased and split on ASCII whitespace. Each shingle of ``shingle_words`` words (or all words
    of a shorter text) is joined with spaces and hashed with XXH64. A bit is set if more than half of the hashes
    have it set, so ties give 0. Null text and text with no words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def compute_fingerprints(texts: Texts) -> pa.Array:
        return to_struct_array(
            fingerprint=np.array(
                [_compute_fingerprint(text, shingle_words) for text in texts], np.int64
            )
        )

    return with_fields(
        documents,
        make_text_udf(compute_fingerprints, "fingerprint bigint")(text_bytes()),
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(itertools.islice(words, offset, None) for offset in range(width))),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, itertools.repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0]


def with_components(
    fingerprinted: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tree_nodes: int = TREE_NODES,
) -> DataFrame:
    """Add ``component_id`` to rows with ``doc_id`` and ``fingerprint``. Drop ``text`` first if it is not needed.

    The component id is the minimum id reachable through fingerprints within Hamming distance ``max_distance``.
    Rows are connected only by fingerprint, even if they share an id. Rows with a null id connect like any other,
    and a component containing only such rows has a null id. Rows with a null fingerprint are never connected.
    """
    rows = stage(
        fingerprinted.drop("component_id").select(
            "fingerprint", F.struct("*").alias("row")
        )
    )
    groups = _find_duplicate_groups(
        rows.select("fingerprint", F.col("row.doc_id").alias("label")),
        max_distance,
        tree_nodes,
    )
    labelled = skew_aware_join(rows, groups, "fingerprint", "left")
    return labelled.select(
        "row.*", F.coalesce("least", "row.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tree_nodes: int = TREE_NODES,
) -> DataFrame:
    """Keep exactly one row per component (see :func:`with_components`), with its columns unchanged.

    The row with the minimum ``doc_id`` is kept, nulls last. Ties are broken by text hash, then by row hash.
    """
    doc_id = F.col("doc_id")
    label = F.struct(
        doc_id.isNull().alias("unnamed"), doc_id, F.xxhash64(text_bytes()).alias("text")
    ).alias("label")
    labels = stage(
        with_fingerprints(documents.select(label, "text"), shingle_words).drop("text")
    )
    grouped = skew_aware_join(
        labels, _find_duplicate_groups(labels, max_distance, tree_nodes), "fingerprint"
    )
    counts = grouped.groupBy(
        "label", (F.col("label") == F.col("least")).alias("stays")
    ).count()
    duplicate_labels = stage(counts.where("NOT stays OR count > 1"))

    rows = documents.select(label, F.struct("*").alias("row"))
    deduplicated = skew_aware_join(
        rows, duplicate_labels.select("label"), "label", "left_anti"
    )
    tied_labels = duplicate_labels.where("stays").select("label")
    if not tied_labels.isEmpty():
        representative = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        deduplicated = deduplicated.union(
            skew_aware_join(rows, tied_labels, "label", "left_semi")
            .groupBy("label")
            .agg(representative)
        )
    return deduplicated.select("row.*")


def _find_duplicate_groups(
    labels: DataFrame, max_distance: int, tree_nodes: int
) -> DataFrame:
    """Map each fingerprint in a multi-row component of ``labels`` to the component's minimum label, ``least``."""
    aggregates = [F.min("label").alias("label"), F.count("*").alias("n_rows")]
    distinct = stage(
        labels.where("fingerprint IS NOT NULL").groupBy("fingerprint").agg(*aggregates)
    )
    edges = find_near_duplicate_edges(
        distinct.select("fingerprint"), max_distance, tree_nodes
    )
    members = distinct.join(
        connected_components(edges).toDF("fingerprint", "component"),
        "fingerprint",
        "left",
    )
    members = members.where("component IS NOT NULL OR n_rows > 1")
    members = checkpoint(
        members.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    min_labels = checkpoint(
        members.groupBy("component").agg(F.min("label").alias("least"))
    )
    return skew_aware_join(members, min_labels, "component").select(
        "fingerprint", "least"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tree_nodes: int = TREE_NODES,
) -> DataFrame:
    """Return edges ``(a, b)`` connecting near-duplicates among distinct ``fingerprint`` values.

    Each task reduces the pairs it finds to one edge per fingerprint. The edges give the same connected
    components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"The distance must lie between 0 and {_BITS - 1}.")
    fingerprint = F.col("fingerprint")
    masks = build_bucket_masks(fingerprints.count(), max_distance, tree_nodes)
    bucket_keys = F.array(
        *(
            F.xxhash64(F.lit(table), fingerprint.bitwiseAND(mask))
            for table, mask in enumerate(masks)
        )
    )
    members = fingerprints.select(fingerprint, F.explode(bucket_keys).alias("cell"))
    shard_counts = members.groupBy("cell").agg(
        F.ceil(F.count("*") / tree_nodes).alias("n_shards")
    )
    members = members.join(
        broadcast_if_small(checkpoint(shard_counts.where("n_shards > 1"))),
        "cell",
        "left",
    )

    # ``shard`` is null when the whole bucket fits in one tree.
    shard = F.pmod(F.xxhash64(fingerprint), "n_shards").alias("shard")
    shards = members.groupBy("cell", shard).agg(
        F.sort_array(F.collect_list(fingerprint)).alias("members")
    )
    shards = shards.where("shard IS NOT NULL OR size(members) > 1")
    build_trees_udf = F.arrow_udf(
        _build_trees, "array<struct<value: bigint, parent: int, distance: tinyint>>"
    )
    trees = checkpoint(
        shards.select("cell", "shard", build_trees_udf("members").alias("tree"))
    )

    sharded_trees = trees.where("shard IS NOT NULL")
    # The join key includes the shard, so a bucket with too many trees to broadcast is still spread across tasks.
    target_shard = F.explode(F.sequence(F.lit(0), F.col("shard") - 1)).alias("shard")
    queries = sharded_trees.where("shard > 0").select(
        "cell", F.col("tree.value").alias("queries"), target_shard
    )
    cross_shard_searches = queries.join(
        broadcast_if_small(sharded_trees), ["cell", "shard"]
    ).select("tree", "queries")
    searches = trees.selectExpr("tree", "tree.value AS queries").union(
        cross_shard_searches
    )
    return searches.mapInArrow(
        lambda batches: _search_trees(batches, max_distance), "a bigint, b bigint"
    )


def build_bucket_masks(
    n_fingerprints: int, max_distance: int, tree_nodes: int = TREE_NODES
) -> list[int]:
    """Return signed bit masks that produce buckets of about ``tree_nodes`` fingerprints.

    Any two fingerprints within ``max_distance`` share at least one bucket.
    """
    n_bits = (n_fingerprints // tree_nodes).bit_length()
    for blocks_per_key in range(1, _MAX_BLOCKS_PER_KEY + 1):
        n_blocks = max_distance + blocks_per_key
        if n_bits <= _BITS // n_blocks * blocks_per_key:
            break
    blocks = [
        range(_BITS * index // n_blocks, _BITS * (index + 1) // n_blocks)
        for index in range(n_blocks)
    ]
    keys = (
        itertools.islice(itertools.chain(*key), n_bits)
        for key in itertools.combinations(blocks, blocks_per_key)
    )
    return (
        np.array(sorted({sum(2**bit for bit in key) for key in keys}), np.uint64)
        .view(np.int64)
        .tolist()
    )


def _build_trees(members: pa.Array) -> pa.Array:
    values = members.flatten().to_numpy()
    offsets = members.offsets.to_numpy()
    offsets = offsets - offsets[0]
    parents, distances = bk_trees.build_bk_trees(values.view(np.uint64), offsets)
    return pa.ListArray.from_arrays(
        offsets, to_struct_array(value=values, parent=parents, distance=distances)
    )


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, parents, distances = (
            field.to_numpy() for field in batch["tree"].flatten().flatten()
        )
        queries = batch["queries"].flatten().to_numpy()
        tree_indices = batch["queries"].value_parent_indices().to_numpy()
        forest = (
            values.view(np.uint64),
            parents,
            distances,
            batch["tree"].offsets.to_numpy(),
        )
        distinct, vertex_ids = np.unique(
            np.concatenate([values, queries]), return_inverse=True
        )
        roots = np.arange(len(distinct))
        for query, node in bk_trees.search(
            *forest, queries.view(np.uint64), tree_indices, radius
        ):
            roots = union_sets(roots, vertex_ids[len(values) + query], vertex_ids[node])
        is_non_root = roots != np.arange(len(distinct))
        yield pa.record_batch(
            {"a": distinct[roots[is_non_root]], "b": distinct[is_non_root]}
        )
