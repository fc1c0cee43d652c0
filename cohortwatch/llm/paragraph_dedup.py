"""Remove near-duplicate paragraphs using MinHash locality-sensitive hashing (LSH).

Exact duplicates are collapsed first, so only distinct paragraphs are banded. Paragraphs that share a band are
compared with the band's pivot, its most frequent member, which resolves a group of near duplicates with one
comparison each. Only those that do not match the pivot are compared with the other members, in bounded-size
tiles that emit one edge per paragraph. Every similar pair that shares a band therefore ends up connected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType
from xxhash import xxh3_128_digest

from cohortwatch.functions.expressions import alias_columns
from cohortwatch.llm.batches import (
    Texts,
    cut_out,
    lengths_to_offsets,
    concat_ranges,
    union_sets,
)
from cohortwatch.llm.collisions import find_hash_collisions
from cohortwatch.llm.frames import (
    REMOVAL_SCHEMA,
    id_or_surrogate,
    iter_text_slices,
    stage_and_release,
    text_bytes,
    make_text_udf,
    unique_column_name,
    with_fields,
)
from cohortwatch.llm.minhash import (
    Banding,
    Words,
    anchor_word_count,
    jaccard_matrix,
    tune_bands,
)
from cohortwatch.operators.graphs import connected_components
from cohortwatch.operators.skew import (
    skew_aware_join,
    split_skewed_groups,
    with_group_totals,
)
from cohortwatch.sources.workspace import checkpoint

_DOCUMENT = ["id", "variant"]
_DIGEST = ["high", "low"]
# A unit (paragraph or anchor) spans bytes ``start`` to ``end`` of its document; ``place`` is its word offset.
_UNIT_SCHEMA = (
    "id bigint, variant int, place int, start int, end int, high bigint, low int, is_paragraph boolean, "
    "bands array<bigint>"
)
# The second corpus scan returns word windows, and paragraph texts keyed by ``number``.
_EXCERPT_SCHEMA = "id bigint, variant int, start int, end int, high bigint, low int, number bigint, text binary"

_SIGNATURE_BATCH_BYTES = 512 * 1024

# Target text size of each block in a tile, and the minimum size counted for a paragraph.
_BLOCK_BYTES = 256 * 1024
_LEAST_PARAGRAPH_BYTES = 2048


@dataclass(frozen=True)
class MatchConfig:
    """Settings for duplicate detection.

    A paragraph is any line with at least one shingle of ``shingle_words`` words; ``min_words`` can raise that minimum.
    Words are split on ASCII whitespace, and ASCII letters are lowercased. Two paragraphs match if their shingle
    sets have a Jaccard similarity of at least ``threshold``. Banding uses at most ``max_hashes`` hashes and finds a
    pair at the threshold with probability ``recall``, and more similar pairs with higher probability.

    Paragraph similarity misses passages pasted into the middle of other text, so an exact-match pass follows.
    It removes every word in a sequence of ``passage_words`` words that also occurs in a single earlier document;
    shorter matches are kept. Set ``passage_words`` to ``None`` to disable this pass.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    min_words: int | None = None
    recall: float = 0.99
    max_hashes: int = 128
    passage_words: int | None = 50

    def __post_init__(self):
        if (
            not 1 <= self.shingle_words <= self.paragraph_words
            or (self.passage_words or 5) < 5
        ):
            raise ValueError(
                "A paragraph must hold at least one shingle, and a passage at least five words."
            )

    @property
    def paragraph_words(self) -> int:
        return self.shingle_words if self.min_words is None else self.min_words

    @property
    def banding(self) -> Banding:
        return tune_bands(self.threshold, self.recall, self.max_hashes)


class _Candidates(NamedTuple):
    """Numbered ``distinct`` paragraphs, ``members`` of bands with more than two paragraphs, and all pivot ``pairs``."""

    distinct: DataFrame
    members: DataFrame
    pairs: DataFrame


def remove_repeated_paragraphs(
    documents: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Deduplicate paragraphs, keeping the earliest (by ``doc_id``, then position) in each connected component of matches.

    Adds ``kept_text``, ``removed`` (maximal byte ranges, end exclusive), ``n_removed_paragraphs`` with their
    ``n_paragraph_bytes``, and ``repeats_of``, the ids of the documents where the removed paragraphs and passages
    first occur. A paragraph is removed along with its line feed; all other removed bytes belong to passages.

    Null text stays null. Paragraphs at the same position in rows that share an id are tied, so
    duplicate rows get the same result. Rows with a null id sort last, under a surrogate id above 2**62.
    """
    key_col = unique_column_name(documents, "_key")
    removals_col = unique_column_name(documents, "_cuts")
    # ``variant`` distinguishes different texts that share an id.
    doc_key = F.struct(
        id_or_surrogate("doc_id", text_bytes()).alias("id"),
        F.hash(text_bytes()).alias("variant"),
    )
    corpus = documents.select(doc_key.alias("key"), text_bytes().alias("text")).select(
        "key.*", "text"
    )
    units = stage_and_release(
        corpus.mapInArrow(
            partial(_compute_signatures, matching, matching.banding), _UNIT_SCHEMA
        )
    )

    candidates = _find_candidates(units.where("is_paragraph"), matching)
    chains, seeds = _find_anchor_chains_and_seeds(units.where("NOT is_paragraph"))
    texts, word_windows = _fetch_candidate_texts(corpus, candidates, seeds, matching)
    removals = _find_duplicate_paragraphs(
        units.where("is_paragraph"), candidates, texts, matching
    )
    if matching.passage_words:
        removals = removals.unionByName(
            _find_duplicate_passages(chains, word_windows, matching)
        )
    paragraph_spans = F.collect_set(
        F.when(F.col("is_paragraph"), F.struct("start", "end"))
    )
    summary = F.struct(
        F.collect_set(F.struct("start", "end")).alias("spans"),
        F.size(paragraph_spans).cast("long").alias("n_paragraphs"),
        F.aggregate(
            paragraph_spans,
            F.expr("0L"),
            lambda total, span: total + span.end - span.start,
        ).alias("n_bytes"),
        F.sort_array(F.collect_set("source")).alias("sources"),
    )
    removals_by_doc = stage_and_release(
        removals.groupBy(F.struct(*_DOCUMENT).alias(key_col)).agg(
            summary.alias(removals_col)
        )
    )

    # A large share of documents have removals, so this table is too large to broadcast.
    annotated = documents.withColumn(key_col, doc_key).join(
        removals_by_doc, key_col, "left"
    )
    annotated = annotated.withColumn(
        key_col,
        F.explode(
            F.array(
                make_text_udf(cut_out, REMOVAL_SCHEMA)(
                    text_bytes(), f"{removals_col}.spans"
                )
            )
        ),
    )
    output_fields = F.struct(
        F.when(F.col("text").isNotNull(), F.col(key_col)["kept"].cast("string")).alias(
            "kept_text"
        ),
        F.col(key_col)["removed"].alias("removed"),
        F.zeroifnull(F.col(removals_col)["n_paragraphs"]).alias("n_removed_paragraphs"),
        F.zeroifnull(F.col(removals_col)["n_bytes"]).alias("n_paragraph_bytes"),
        F.coalesce(F.col(removals_col)["sources"], F.array()).alias("repeats_of"),
    )
    return with_fields(annotated, output_fields).drop(key_col, removals_col)


def _compute_signatures(
    matching: MatchConfig, banding: Banding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute a 96-bit digest of the words in each paragraph and anchor, plus LSH band keys for paragraphs."""
    for batch, texts in iter_text_slices(batches, _SIGNATURE_BATCH_BYTES):
        words = Words.of(texts)
        first, sizes = words.paragraphs(matching.paragraph_words)
        band_keys = (
            words.band_keys(first, sizes, matching.shingle_words, banding)
            .ravel()
            .view(np.int64)
        )
        yield _build_unit_batch(batch, words, first, sizes, band_keys)
        if matching.passage_words:
            yield _build_unit_batch(
                batch, words, *words.anchors(matching.passage_words), None
            )


def _build_unit_batch(
    batch: pa.RecordBatch,
    words: Words,
    first: np.ndarray,
    sizes: np.ndarray,
    band_keys: np.ndarray | None,
) -> pa.RecordBatch:
    is_paragraph = band_keys is not None
    rows = words.rows[first]
    starts, ends = (
        (words.line_starts, words.line_ends)
        if is_paragraph
        else (words.starts, words.ends)
    )
    hashes = memoryview(words.hashes)
    word_ranges = zip(first.tolist(), (first + sizes).tolist())
    digests = np.frombuffer(
        b"".join([xxh3_128_digest(hashes[start:end]) for start, end in word_ranges]),
        np.int64,
    )
    band_keys = pa.array(band_keys if is_paragraph else [], pa.int64())
    columns = {
        **{name: batch[name].take(rows) for name in _DOCUMENT},
        "place": (first - np.searchsorted(words.rows, rows)).astype(np.int32),
        "start": starts[first].astype(np.int32),
        "end": ends[first + sizes - 1].astype(np.int32),
        "high": digests[::2].copy(),
        "low": digests[1::2].astype(np.int32),
        "is_paragraph": np.full(len(rows), is_paragraph),
        "bands": pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * (len(band_keys) // max(len(rows), 1)), band_keys
        ),
    }
    return pa.record_batch(columns)


def _find_candidates(paragraphs: DataFrame, matching: MatchConfig) -> _Candidates:
    aggregations = {
        "earliest": F.min(F.struct("id", "start", "variant", "end")),
        "copies": F.count("*"),
    }
    # Staging keeps these ids stable. More copies give a smaller id, so a band's minimum is a good pivot.
    paragraph_id = F.monotonically_increasing_id() - F.shiftleft(
        F.least("copies", F.lit(127)), 56
    )
    distinct = stage_and_release(
        paragraphs.groupBy(*_DIGEST)
        .agg(*alias_columns(aggregations))
        .withColumn("number", paragraph_id)
    )

    n_bands = paragraphs.count() * matching.banding.bands
    collisions = find_hash_collisions(
        paragraphs.selectExpr("high AS owner", "bands AS hashes"), n_bands
    ).toDF("high", "band")
    collisions = stage_and_release(
        collisions.join(distinct, "high").select("number", "band")
    )
    band_stats = [
        F.min("number").alias("pivot"),
        F.max("number").alias("last"),
        F.count("*").alias("size"),
    ]
    bands = stage_and_release(collisions.groupBy("band").agg(*band_stats))
    members = stage_and_release(
        skew_aware_join(
            collisions, bands.where("size > 2").select("band", "pivot"), "band"
        )
    )
    pairs = (
        members.where("number > pivot")
        .select("pivot", "number")
        .union(bands.select("pivot", "last"))
    )
    return _Candidates(distinct, members, checkpoint(pairs.distinct()))


def _find_anchor_chains_and_seeds(anchors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return chains matching earlier documents (see :func:`_chain_anchors`) and all occurrences of their boundary anchors."""
    shared = stage_and_release(_find_shared_anchors(anchors))
    chains = stage_and_release(_chain_anchors(shared.where("id > first.id")))
    boundary_anchors = stage_and_release(
        chains.selectExpr("inline(array(opening, closing))").distinct()
    )
    return chains, skew_aware_join(
        shared.select(*_DOCUMENT, "place", *_DIGEST), boundary_anchors, _DIGEST
    ).drop(*_DIGEST)


def _fetch_candidate_texts(
    corpus: DataFrame, candidates: _Candidates, seeds: DataFrame, matching: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Fetch the ``(number, text)`` of candidate paragraphs and the word windows around ``seeds`` in a single scan."""
    schema = to_arrow_schema(DataType.fromDDL(_EXCERPT_SCHEMA))

    def read_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches, _SIGNATURE_BATCH_BYTES):
            for extracted in _extract_excerpts(batch, texts, matching):
                columns = [
                    (
                        extracted[name]
                        if name in extracted.schema.names
                        else pa.nulls(len(extracted))
                    )
                    for name in schema.names
                ]
                yield pa.record_batch(columns, schema.names).cast(schema)

    candidate_ids = candidates.pairs.select(
        F.explode(F.array("pivot", "number")).alias("number")
    ).distinct()
    candidate_spans = candidates.distinct.join(
        candidate_ids, "number", "left_semi"
    ).select("number", "earliest.*")
    candidate_spans = candidate_spans.select(
        *_DOCUMENT, F.struct("number", "start", "end").alias("paragraph")
    )
    requests = candidate_spans.unionByName(seeds, allowMissingColumns=True).groupBy(
        *_DOCUMENT
    )
    requests = requests.agg(
        F.collect_list("paragraph").alias("paragraphs"),
        F.collect_set("place").alias("seeds"),
    )
    excerpts = stage_and_release(
        corpus.join(stage_and_release(requests), _DOCUMENT).mapInArrow(
            read_excerpts, _EXCERPT_SCHEMA
        )
    )
    texts = (
        excerpts.where("number IS NOT NULL")
        .select("number", "text")
        .dropDuplicates(["number"])
    )
    return stage_and_release(texts), excerpts.where("number IS NULL").drop(
        "number", "text"
    )


def _extract_excerpts(
    batch: pa.RecordBatch, texts: Texts, matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    rows = batch["paragraphs"].value_parent_indices().to_numpy()
    paragraph_ids, starts, ends = (
        field.to_numpy() for field in batch["paragraphs"].flatten().flatten()
    )
    content = Texts(
        texts.data[concat_ranges(texts.offsets[rows] + starts, ends - starts)],
        lengths_to_offsets(ends - starts),
    )
    yield pa.record_batch({"number": paragraph_ids, "text": content.to_arrow()})
    rows = batch["seeds"].value_parent_indices().to_numpy()
    word_offsets = batch["seeds"].flatten().to_numpy()
    if len(word_offsets):
        words = Words.of(texts)
        yield _build_unit_batch(
            batch,
            words,
            *words.windows_around(matching.passage_words, rows, word_offsets),
            None,
        )


def _find_duplicate_paragraphs(
    paragraphs: DataFrame,
    candidates: _Candidates,
    texts: DataFrame,
    matching: MatchConfig,
) -> DataFrame:
    components = connected_components(
        _find_similarity_edges(candidates, texts, matching)
    ).toDF("number", "component")
    members = candidates.distinct.join(components, "number", "left").where(
        "component IS NOT NULL OR copies > 1"
    )
    members = stage_and_release(
        members.withColumn("component", F.coalesce("component", "number"))
    )
    canonical = checkpoint(
        members.groupBy("component").agg(F.min("earliest").alias("keeper"))
    )
    canonical_by_digest = stage_and_release(
        skew_aware_join(members, canonical, "component").select(*_DIGEST, "keeper")
    )
    duplicates = skew_aware_join(
        paragraphs.drop("bands"), canonical_by_digest, _DIGEST
    ).where("(id, start) > (keeper.id, keeper.start)")
    return duplicates.select(
        *_DOCUMENT, "start", "end", "is_paragraph", F.col("keeper.id").alias("source")
    )


def _find_duplicate_passages(
    chains: DataFrame, word_windows: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return spans covering exactly the sequences of ``passage_words`` words that also occur in an earlier document.

    Every such sequence contains an anchor, so it either lies within a chain of anchors that are consecutive in one
    earlier document, or contains a chain's first or last anchor. Only the ``word_windows`` around those boundary
    anchors are compared individually.
    """
    sources = word_windows.groupBy(*_DIGEST).agg(
        F.min("id").alias("source"), F.max("id").alias("last")
    )
    duplicate_windows = skew_aware_join(
        word_windows,
        stage_and_release(sources.where("source < last").drop("last")),
        _DIGEST,
    ).where("id > source")
    long_chains = chains.where(
        F.col("reach") + anchor_word_count(matching.passage_words)
        >= matching.passage_words
    )
    spans = (
        df.select(*_DOCUMENT, "start", "end", "source")
        for df in (long_chains, duplicate_windows)
    )
    return DataFrame.union(*spans).withColumn("is_paragraph", F.lit(False))


def _find_shared_anchors(anchors: DataFrame) -> DataFrame:
    """Find cross-document anchors and attach their ``first`` occurrence in one shuffle; skewed keys use a lookup instead."""
    aggregations = {"first": F.min(F.struct(*_DOCUMENT, "place")), "last": F.max("id")}
    regular, skewed = split_skewed_groups(
        anchors.drop("bands", "is_paragraph"), _DIGEST
    )
    annotated = regular.withColumns(
        {
            name: agg.over(Window.partitionBy(*_DIGEST))
            for name, agg in aggregations.items()
        }
    )
    if skewed is not None:
        annotated = annotated.unionByName(
            with_group_totals(skewed, _DIGEST, **aggregations)
        )
    return annotated.where("first.id < last").drop("last")


def _chain_anchors(anchors: DataFrame) -> DataFrame:
    """Merge overlapping anchors into maximal chains whose first occurrences have the same relative offsets in one document."""
    doc_window = Window.partitionBy(*_DOCUMENT).orderBy("place")
    alignment = F.expr("struct(first.id, first.variant, first.place - place)")
    extends_chain = (F.lag("end").over(doc_window) > F.col("start")) & (
        F.lag(alignment).over(doc_window) == alignment
    )
    flagged = anchors.withColumn("opens", ~extends_chain.eqNullSafe(True))
    aggregations = {
        "start": F.min("start"),
        "end": F.max("end"),
        "source": F.min("first.id"),
        "reach": F.max("place") - F.min("place"),
        "opening": F.min_by(F.struct(*_DIGEST), "place"),
        "closing": F.max_by(F.struct(*_DIGEST), "place"),
    }
    with_chain_ids = flagged.withColumn("stretch", F.count_if("opens").over(doc_window))
    return with_chain_ids.groupBy(*_DOCUMENT, "stretch").agg(
        *alias_columns(aggregations)
    )


def _find_similarity_edges(
    candidates: _Candidates, texts: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return verified edges ``(a, b)`` that connect every pair of similar paragraphs sharing a band."""
    _, members, pairs = candidates
    singleton_blocks = texts.select(
        "number", F.array(F.struct("number", "text")).alias("block")
    )
    tiles = skew_aware_join(
        pairs.join(singleton_blocks.toDF("number", "right"), "number"),
        singleton_blocks.toDF("pivot", "left"),
        "pivot",
    )
    verify = partial(_verify_tiles, matching)
    pivot_edges = checkpoint(
        tiles.select("left", "right").mapInArrow(verify, "a bigint, b bigint")
    )

    pivot_matches = pivot_edges.selectExpr(
        "a AS pivot", "b AS number", "true AS settled"
    )
    members = (
        members.where("number > pivot")
        .join(pivot_matches, ["pivot", "number"], "left")
        .fillna({"settled": False})
    )
    return pivot_edges.union(
        _remaining_tiles(members, texts).mapInArrow(verify, "a bigint, b bigint")
    )


def _remaining_tiles(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Build block pairs ``(left, right)`` to compare each member that did not match its pivot with the rest of its band."""
    members = members.join(
        texts.select("number", F.octet_length("text").alias("n_bytes")), "number"
    )
    members = checkpoint(
        members.withColumn(
            "weight", F.greatest("n_bytes", F.lit(_LEAST_PARAGRAPH_BYTES))
        )
    )
    bands = members.groupBy("band").agg(
        F.expr(f"ceil(sum(if(settled, 0, weight)) / {_BLOCK_BYTES}) AS n_open"),
        F.expr(f"ceil(sum(if(settled, weight, 0)) / {_BLOCK_BYTES}) AS n_settled"),
    )
    bands = checkpoint(bands.where("n_open > 0"))
    block_id = F.expr(
        "if(settled, n_open + pmod(xxhash64(number), n_settled), pmod(xxhash64(number), n_open)) AS block"
    )
    blocks = (
        skew_aware_join(members, bands, "band")
        .select("band", block_id, "number")
        .join(texts, "number")
    )
    blocks = blocks.groupBy("band", "block").agg(
        F.collect_list(F.struct("number", "text"))
    )
    tiles = bands.selectExpr(
        "*", "explode(sequence(0, n_open - 1)) AS one"
    ).repartition("band", "one")
    tiles = tiles.selectExpr(
        "band", "one", "explode(sequence(one, n_open + n_settled - 1)) AS other"
    )
    tiles = tiles.join(blocks.toDF("band", "one", "left"), ["band", "one"])
    return tiles.join(blocks.toDF("band", "other", "right"), ["band", "other"]).select(
        "left", "right"
    )


def _verify_tiles(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute exact Jaccard similarity within each tile and link each paragraph to the smallest id in its component."""
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for tile in zip(batch["left"], batch["right"]):
            (left_ids, left_texts), (right_ids, right_texts) = (
                side.values.flatten() for side in tile
            )
            similarity = jaccard_matrix(
                left_texts.to_pylist(), right_texts.to_pylist(), matching.shingle_words
            )
            left_idx, right_idx = np.nonzero(similarity >= matching.threshold)
            if len(left_idx) == 1:
                edges.append(
                    np.sort(
                        [
                            left_ids.to_numpy()[left_idx],
                            right_ids.to_numpy()[right_idx],
                        ],
                        axis=0,
                    )
                )
            elif len(left_idx):
                ids, inverse = np.unique(
                    np.concatenate([left_ids, right_ids]), return_inverse=True
                )
                edges.append(
                    [
                        ids[
                            union_sets(
                                np.arange(len(ids)),
                                inverse[left_idx],
                                inverse[len(left_ids) + right_idx],
                            )
                        ],
                        ids,
                    ]
                )
        roots, nodes = np.concatenate(edges, axis=1)
        yield pa.record_batch({"a": roots[roots < nodes], "b": nodes[roots < nodes]})
