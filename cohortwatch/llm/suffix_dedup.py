"""Exact substring deduplication using a suffix array built from a prefix-free parse.

Suffixes that share their first ``min_bytes`` bytes start in phrases with the same closing trigger. The
suffix array is therefore sharded by trigger, and the shards never need to be merged:

1. Parse each distinct text and shuffle only its trigger hashes. A phrase whose trigger occurs once is the
   only one in its shard and needs no sorting.
2. Shuffle the remaining phrases (the repetitive part of the corpus) to their trigger's shard as excerpts.
   An excerpt is the phrase plus as much of the following text as a comparison can read.
3. In each shard, sort the suffixes of the dictionary and of the parse, and combine them into the corpus's
   suffix order. Equal substrings are then adjacent, and all but the first occurrence are marked as duplicates.
4. Join the duplicate spans back to their documents.

Each shard compares raw bytes, so trigger hash collisions affect performance but not correctness.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch import limits
from cohortwatch.llm.batches import (
    Texts,
    is_run_start,
    cut_out,
    hash_windows,
    merge_spans,
    uint64_view,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
    sliding_windows,
)
from cohortwatch.llm.frames import (
    REMOVAL_SCHEMA,
    id_or_surrogate,
    estimate_num_partitions,
    iter_text_slices,
    text_bytes,
    make_text_udf,
    unique_column_name,
    with_fields,
)
from cohortwatch.llm.prefix_free import PrefixFreeParser
from cohortwatch.sources.workspace import stage

MIN_BYTES = 100

_PARTITION_BYTES = 64 * 1024 * 1024
_BUCKETS_PER_PARTITION = 4
_EXCERPTS_PER_BATCH = 200_000

# A trigger at the skew threshold appears about this many times in the skew detection sample.
_PROBES = 32
_LEAST_CROWD, _MOST_CROWD = 1000, 30_000
_MAX_SKEWED_TRIGGERS = 1_000_000

# A phrase occurrence: truncated trigger hash, start offset and document id. Hash 0 flags a trigger known to repeat.
_OCCURRENCE_DTYPE = np.dtype([("trigger", "<u4"), ("start", "<u4"), ("id", "<i8")])

# Duplicate spans found map-side are shuffled along with the excerpts; they set ``end`` instead of ``excerpt``.
_SPAN_SCHEMA = "id bigint, variant int, start bigint, end bigint"
_EXCERPT_SCHEMA = f"{_SPAN_SCHEMA}, shard bigint, excerpt binary"


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove every byte of ``text`` covered by a ``min_bytes``-byte substring that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start offset. Substrings never cross documents, may overlap,
    and are matched against the original input. Adds ``n_bytes``, ``removed`` (maximal spans, end-exclusive)
    and ``kept``, which is binary because a removal may split a character; see :func:`kept_text`.

    Null text is treated as empty. Rows with the same id and the same substring at the same offset both keep it,
    so duplicate rows get the same result. Rows with a null id sort last, in an order determined by their text.
    """
    spark = documents.sparkSession
    parser = PrefixFreeParser(min_bytes)
    id_col, digest_col, collected_col = (
        unique_column_name(documents, name) for name in ("_place", "_digest", "_joined")
    )
    corpus = documents.withColumn(digest_col, F.unhex(F.sha2(text_bytes(), 256)))
    corpus = corpus.withColumn(id_col, id_or_surrogate("doc_id", digest_col))
    aggregates = [
        F.min(id_col).alias("id"),
        F.max(F.octet_length(text_bytes())).alias("n_bytes"),
    ]
    first_occurrences = stage(
        corpus.groupBy(F.col(digest_col).alias("digest")).agg(*aggregates)
    )
    total_bytes = first_occurrences.agg(F.sum("n_bytes")).first()[0] or 0
    n_partitions = estimate_num_partitions(spark, total_bytes, _PARTITION_BYTES)
    skewed_triggers = _find_skewed_triggers(
        documents, parser, total_bytes, n_partitions
    )

    def join_collected_values(
        df: DataFrame, values_df: DataFrame, value: Column | str
    ) -> DataFrame:
        collected = (
            values_df.repartition(n_partitions, "id")
            .groupBy("id")
            .agg(F.collect_set(value))
        )
        return df.join(collected.toDF(id_col, collected_col), id_col, "left")

    # All three passes over the texts reuse this shuffle, and everything joined to it is co-partitioned.
    corpus = join_collected_values(
        corpus.repartition(n_partitions, id_col), first_occurrences, "digest"
    )
    is_duplicate_col = unique_column_name(documents, "_is_copy")
    corpus = corpus.withColumn(
        is_duplicate_col,
        ~F.array_contains(collected_col, F.col(digest_col)).eqNullSafe(True),
    ).drop(collected_col)
    # ``variant`` distinguishes different texts that share an id.
    variant = F.hash(digest_col)
    text = F.when(~F.col(is_duplicate_col), text_bytes()).alias("text")

    def select_sorted_texts(df: DataFrame, *extra_columns: Column) -> DataFrame:
        """Sort within partitions so retries are deterministic: task output depends on how texts are batched."""
        rows = df.select(
            F.col(id_col).alias("id"),
            variant.alias("variant"),
            text,
            "doc_id",
            *extra_columns,
        )
        return rows.sortWithinPartitions("id", "variant")

    bucket_phrases = partial(
        _bucket_by_trigger, parser, n_partitions * _BUCKETS_PER_PARTITION
    )
    occurrences = select_sorted_texts(corpus).mapInArrow(
        bucket_phrases, "bucket bigint, sightings binary"
    )
    repeated_phrases = occurrences.groupBy("bucket").applyInArrow(
        _find_repeated_phrases, "id bigint, start bigint"
    )
    candidates = select_sorted_texts(
        join_collected_values(corpus, repeated_phrases, "start"),
        F.col(collected_col).alias("starts"),
    )
    excerpts = candidates.mapInArrow(
        partial(_shard_excerpts, parser, skewed_triggers), _EXCERPT_SCHEMA
    )
    shards = excerpts.repartition(n_partitions, "shard").sortWithinPartitions("shard")
    duplicate_spans = shards.mapInArrow(
        partial(_mark_duplicates_by_shard, parser), _SPAN_SCHEMA
    )

    corpus_with_spans = join_collected_values(
        corpus, duplicate_spans, F.struct("variant", "start", "end")
    )
    length = F.octet_length(text_bytes()).cast("long")
    full_span = F.array(
        F.struct(
            variant.alias("variant"),
            F.lit(0).cast("long").alias("start"),
            length.alias("end"),
        )
    )
    variant_spans = F.filter(collected_col, lambda span: span.variant == variant)
    spans = F.when(
        F.col(is_duplicate_col) & (length >= min_bytes), full_span
    ).otherwise(variant_spans)
    remove_spans_udf = make_text_udf(cut_out, REMOVAL_SCHEMA)
    return with_fields(corpus_with_spans, remove_spans_udf(text_bytes(), spans)).drop(
        id_col, digest_col, collected_col, is_duplicate_col
    )


def kept_text(column: Column | str = "kept") -> Column:
    """Decode the retained bytes as UTF-8, replacing partially removed characters with U+FFFD."""
    return F.make_valid_utf8(
        (F.col(column) if isinstance(column, str) else column).cast("string")
    )


def _find_leading_phrases(
    parser: PrefixFreeParser, texts: Texts
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, offset, excerpt length and trigger hash of each phrase where a full-length substring starts."""
    rows, starts, ends, is_closed = parser.parse(texts)
    is_leading = is_closed & (starts + parser.span <= texts.offsets[rows + 1])
    rows = rows[is_leading]
    starts = starts[is_leading]
    trigger_starts = ends[is_leading] - parser.trigger
    lengths = (
        np.minimum(trigger_starts - 1 + parser.span, texts.offsets[rows + 1]) - starts
    )
    hashes = hash_windows(uint64_view(texts.data), trigger_starts, parser.trigger).view(
        np.int64
    )
    return rows, starts - texts.offsets[rows], lengths, hashes


def _find_skewed_triggers(
    documents: DataFrame, parser: PrefixFreeParser, total_bytes: int, n_partitions: int
) -> np.ndarray:
    """Return the hashes of triggers so frequent that their shard would be too large for one task.

    Frequencies are estimated from a sample and only the most frequent triggers are collected, since the
    result only affects how finely shards are split.
    """
    n_phrases = 2 * total_bytes // parser.gap
    target_bucket_size = max(
        _LEAST_CROWD, n_phrases // (n_partitions * _BUCKETS_PER_PARTITION)
    )
    skew_threshold = min(
        target_bucket_size,
        _MOST_CROWD,
        limits.MAX_GROUP_ROWS.of(documents.sparkSession),
    )
    sample_threshold = min(_PROBES, skew_threshold)

    def hash_triggers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"hash": _find_leading_phrases(parser, texts)[3]})
            for _, texts in iter_text_slices(batches)
        )

    sample = documents.select(text_bytes().alias("text")).sample(
        fraction=sample_threshold / skew_threshold, seed=0
    )
    counts = (
        sample.mapInArrow(hash_triggers, "hash bigint")
        .groupBy("hash")
        .count()
        .where(F.col("count") >= sample_threshold)
    )
    return (
        counts.orderBy(F.desc("count"))
        .limit(_MAX_SKEWED_TRIGGERS)
        .toArrow()["hash"]
        .to_numpy()
    )


def _bucket_by_trigger(
    parser: PrefixFreeParser, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bucket phrase occurrences by trigger hash, packing each bucket into one binary value."""
    for batch, texts in iter_text_slices(batches):
        rows, starts, _, hashes = _find_leading_phrases(parser, texts)
        occurrences = np.empty(len(rows), _OCCURRENCE_DTYPE)
        occurrences["trigger"], occurrences["start"], occurrences["id"] = (
            hashes,
            starts,
            batch["id"].to_numpy()[rows],
        )
        buckets = (hashes >> 32) % n_buckets
        # A bucket needs only two occurrences to detect a repeated trigger. Spread the rest to balance the load.
        order = np.argsort(hashes, kind="stable")
        surplus = order[2:][hashes[order[2:]] == hashes[order[:-2]]]
        occurrences["trigger"][surplus] = 0
        buckets[surplus] = (occurrences["id"][surplus] + starts[surplus]) % n_buckets
        bucket_ids, sizes = np.unique(buckets, return_counts=True)
        packed = occurrences[np.argsort(buckets, kind="stable")].view(np.uint8)
        packed = Texts(packed, lengths_to_offsets(sizes) * _OCCURRENCE_DTYPE.itemsize)
        yield pa.record_batch({"bucket": bucket_ids, "sightings": packed.to_arrow()})


def _find_repeated_phrases(bucket: pa.Table) -> pa.Table:
    occurrences = Texts.of(bucket["sightings"]).data.view(_OCCURRENCE_DTYPE)
    _, trigger_indices, counts = np.unique(
        occurrences["trigger"], return_inverse=True, return_counts=True
    )
    repeated = occurrences[
        (counts[trigger_indices] > 1) | (occurrences["trigger"] == 0)
    ]
    return pa.table(
        {"id": repeated["id"].copy(), "start": repeated["start"].astype(np.int64)}
    )


def _shard_excerpts(
    parser: PrefixFreeParser, crowded: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract an excerpt for each candidate phrase and assign its shard key.

    Suffixes of the skewed triggers in ``crowded`` are spread across all shards by substring hash.
    """
    for batch, texts in iter_text_slices(
        batch.filter(batch["starts"].is_valid()) for batch in batches
    ):
        rows, starts, lengths, hashes = _find_leading_phrases(parser, texts)
        candidate_keys = (
            batch["starts"].value_parent_indices().to_numpy() << 32
            | batch["starts"].flatten().to_numpy()
        )
        candidates = np.flatnonzero(
            np.isin(rows << 32 | starts, candidate_keys, assume_unique=True)
        )
        for chunk in np.array_split(
            candidates, len(candidates) // _EXCERPTS_PER_BATCH + 1
        ):
            content = _gather(
                texts.data, texts.offsets[rows[chunk]] + starts[chunk], lengths[chunk]
            )
            excerpts, duplicate_spans = _deduplicate_excerpts(
                _build_excerpt_batch(
                    batch, rows[chunk], starts[chunk], content, hashes[chunk]
                )
            )
            is_skewed = np.isin(excerpts["shard"], crowded)
            yield from (
                excerpts.filter(~is_skewed),
                _pad_to_excerpt_schema(duplicate_spans),
            )
            yield from _explode_suffixes(excerpts.filter(is_skewed), parser.span)


def _explode_suffixes(
    excerpts: pa.RecordBatch, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    texts = Texts.of(excerpts["excerpt"])
    counts = texts.lengths - min_bytes + 1
    for chunk in slice_by_size(counts, _EXCERPTS_PER_BATCH):
        rows = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
        suffix_offsets = concat_ranges(0, counts[chunk])
        content = _gather(
            texts.data,
            texts.offsets[rows] + suffix_offsets,
            np.full(len(rows), min_bytes),
        )
        shards = hash_windows(
            uint64_view(content.data), content.offsets[:-1], min_bytes
        ).view(np.int64)
        starts = excerpts["start"].to_numpy()[rows] + suffix_offsets
        suffixes, duplicate_spans = _deduplicate_excerpts(
            _build_excerpt_batch(excerpts, rows, starts, content, shards)
        )
        yield from (suffixes, _pad_to_excerpt_schema(duplicate_spans))


def _gather(data: np.ndarray, positions: np.ndarray, lengths: np.ndarray) -> Texts:
    width = lengths.max(initial=1)
    return Texts(
        sliding_windows(data, width)[positions][np.arange(width) < lengths[:, None]],
        lengths_to_offsets(lengths),
    )


def _build_excerpt_batch(
    source: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    content: Texts,
    shards: np.ndarray,
) -> pa.RecordBatch:
    key_columns = {
        "id": source["id"].take(rows),
        "variant": source["variant"].take(rows),
        "start": starts,
    }
    null_ends = pa.nulls(len(rows), pa.int64())
    return pa.record_batch(
        {
            **key_columns,
            "end": null_ends,
            "shard": shards,
            "excerpt": content.to_arrow(),
        }
    )


def _deduplicate_excerpts(
    excerpts: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the earliest occurrences of each distinct excerpt, and spans fully covering the later duplicates."""
    is_duplicate = _is_later_occurrence(
        excerpts["excerpt"].dictionary_encode().indices.to_numpy(),
        _corpus_positions(excerpts),
    )
    starts = excerpts["start"].to_numpy()[is_duplicate]
    lengths = Texts.of(excerpts["excerpt"]).lengths[is_duplicate]
    return excerpts.filter(~is_duplicate), _build_span_batch(
        excerpts, np.flatnonzero(is_duplicate), starts, starts + lengths
    )


def _build_span_batch(
    excerpts: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Build document spans for the excerpts at ``rows``, merging across consecutive excerpts of the same document."""
    is_document_start = is_run_start(excerpts["id"].to_numpy()) | is_run_start(
        excerpts["variant"].to_numpy()
    )
    base_offsets = (
        np.maximum.accumulate(is_document_start * np.arange(len(excerpts)))[rows] << 32
    )
    starts, ends = merge_spans(base_offsets + starts, base_offsets + ends)
    key_columns = {
        name: excerpts[name].take(starts >> 32) for name in ("id", "variant")
    }
    return pa.record_batch(
        {**key_columns, "start": starts % 2**32, "end": ends % 2**32}
    )


def _pad_to_excerpt_schema(spans: pa.RecordBatch) -> pa.RecordBatch:
    shards = pa.array(spans["id"].to_numpy() + spans["start"].to_numpy())
    return spans.append_column("shard", shards).append_column(
        "excerpt", pa.nulls(len(spans), pa.binary())
    )


def _corpus_positions(excerpts: pa.RecordBatch) -> np.ndarray:
    """Return sort keys that order excerpts by document id, then by start offset."""
    return (
        np.unique(excerpts["id"].to_numpy(), return_inverse=True)[1] << 32
        | excerpts["start"].to_numpy()
    )


def _is_later_occurrence(groups: np.ndarray, positions: np.ndarray) -> np.ndarray:
    earliest = np.full(len(groups), np.iinfo(np.int64).max)
    np.minimum.at(earliest, groups, positions)
    return positions > earliest[groups]


def _mark_duplicates_by_shard(
    parser: PrefixFreeParser, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans from shard-sorted excerpts, buffering only the shard that may span into the next batch."""
    buffered = []
    for batch in batches:
        yield batch.filter(batch["end"].is_valid()).drop_columns(["shard", "excerpt"])
        excerpts, duplicate_spans = _deduplicate_excerpts(
            pa.concat_batches([*buffered, batch.filter(batch["end"].is_null())])
        )
        yield duplicate_spans
        is_last_shard = excerpts["shard"].to_numpy() == batch["shard"][-1].as_py()
        buffered = [excerpts.filter(is_last_shard)]
        yield from _mark_duplicates(parser, excerpts.filter(~is_last_shard))
    for excerpts in buffered:
        yield from _mark_duplicates(parser, excerpts)


def _mark_duplicates(
    parser: PrefixFreeParser, excerpts: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    is_shard_start = is_run_start(excerpts["shard"].to_numpy())
    excerpts = excerpts.filter(~(is_shard_start & np.roll(is_shard_start, -1)))
    if not len(excerpts):
        return
    rows, suffix_offsets, is_group_start = parser.sort_suffixes(
        Texts.of(excerpts["excerpt"])
    )
    is_duplicate = _is_later_occurrence(
        np.cumsum(is_group_start) - 1,
        _corpus_positions(excerpts)[rows] + suffix_offsets,
    )
    starts = (
        excerpts["start"].to_numpy()[rows[is_duplicate]] + suffix_offsets[is_duplicate]
    )
    yield _build_span_batch(excerpts, rows[is_duplicate], starts, starts + parser.span)
