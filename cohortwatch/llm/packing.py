"""Pack tokenised documents into as few fixed-length training sequences as possible.

Chunks of equal length are interchangeable, so a single bin-packing plan for the whole corpus is built from
the length histogram, which has at most ``capacity`` entries. Each chunk is then assigned a position from its
rank among chunks of the same length. No sequence is wasted at partition boundaries.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from os import PathLike

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch import limits
from cohortwatch.functions.expressions import nested_literal
from cohortwatch.llm.batches import (
    Texts,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
)
from cohortwatch.llm.bin_plans import BinPattern, plan_bins
from cohortwatch.llm.frames import SLICE_BYTES, text_bytes
from cohortwatch.llm.tokens import Encoder, load_tokenizer, read_vocabulary
from cohortwatch.sources.workspace import stage

CAPACITY = 1024
END_OF_DOCUMENT = 2

_TOKEN_ID_DTYPE = np.dtype("<u4")

# Target number of buckets for ranking chunks, and the minimum rows per bucket.
_RANK_BUCKETS, _LEAST_BUCKET_ROWS = 4096, 128


def chunk_documents(
    documents: DataFrame,
    capacity: int = CAPACITY,
    end_id: int = END_OF_DOCUMENT,
    tokenizer_file: str | PathLike | None = None,
) -> DataFrame:
    """Tokenise ``documents(doc_id, text)``, append ``end_id``, and split into chunks of at most ``capacity`` tokens.

    Returns only ``(doc_id, piece, start, length, ids)``, with ``ids`` as little-endian 32-bit integers.
    Every chunk except a document's first is full. Null or empty text produces just ``end_id``. Rows with a
    null or duplicate id are processed like any other document.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    vocabulary = read_vocabulary(tokenizer_file)

    def encode_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(load_tokenizer(vocabulary))
        for batch in batches:
            texts = Texts.of(batch["text"])
            for rows in slice_by_size(texts.lengths, SLICE_BYTES):
                ids, offsets = encoder.encode(texts[rows])
                ids = np.insert(ids, offsets[1:], end_id).astype(
                    _TOKEN_ID_DTYPE, copy=False
                )
                yield from _pieces(
                    batch["doc_id"][rows], ids, np.diff(offsets) + 1, capacity
                )

    source = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")
    )
    return source.mapInArrow(
        encode_and_chunk,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, n_tokens: np.ndarray, capacity: int
) -> Iterator[pa.RecordBatch]:
    n_chunks = -(-n_tokens // capacity)
    doc_idx = np.repeat(np.arange(len(n_tokens)), n_chunks)
    chunk_idx = concat_ranges(0, n_chunks)
    end = n_tokens[doc_idx] - (n_chunks[doc_idx] - 1 - chunk_idx) * capacity
    length = np.minimum(end, capacity)
    token_bytes = Texts(
        token_ids.view(np.uint8), lengths_to_offsets(length) * _TOKEN_ID_DTYPE.itemsize
    )
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "piece": chunk_idx.astype(np.int32),
        "start": end - length,
        "length": length,
    }
    chunks = pa.record_batch({**columns, "ids": token_bytes.to_arrow()})
    return (chunks[rows] for rows in slice_by_size(token_bytes.lengths, SLICE_BYTES))


def pack_pieces(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``chunks(doc_id, piece, length)``.

    Sequences are numbered from 0 and filled without gaps. The packing does not depend on how the input
    is partitioned: ties between equal-length chunks are broken by id and content, and duplicate rows each
    get their own position. Both columns are null if the length is null or outside 1 to ``capacity``. Drop
    ``ids`` beforehand if only the positions are needed, since all columns are staged and shuffled once.
    """
    chunks = chunks.drop("sequence_id", "offset")
    length = F.when(F.col("length").between(1, capacity), F.col("length").cast("int"))
    staged = stage(chunks.select(length.alias("length"), F.struct("*").alias("row")))
    histogram = dict(staged.groupBy("length").count().collect())
    has_invalid_lengths = histogram.pop(None, 0) > 0
    slots = staged.sparkSession.createDataFrame(
        _build_slot_table(plan_bins(histogram, capacity))
    )

    slot_rank = F.col("rank") - F.col("first_rank")
    join_condition = (
        (F.col("length") == F.col("size"))
        & (slot_rank >= 0)
        & (slot_rank < F.col("n_pieces"))
    )
    packed = (
        _rank_by_length(staged, histogram)
        .join(F.broadcast(slots), join_condition)
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div each AS sequence_id",
            "first_offset + (rank - first_rank) % each * size AS offset",
        )
    )
    if has_invalid_lengths:
        return packed.union(
            staged.where("length IS NULL").select("row.*", F.lit(None), F.lit(None))
        )
    return packed


def _build_slot_table(plan: list[BinPattern]) -> pa.Table:
    """Map each run of each bin pattern to the range of chunk ranks that fills it. The capacity bounds the row count."""
    columns = (
        "size",
        "first_rank",
        "n_pieces",
        "each",
        "first_sequence",
        "first_offset",
    )
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern in plan:
        offset = 0
        for size, chunks_per_bin in pattern.runs:
            slots.append(
                dict(
                    zip(
                        columns,
                        (
                            size,
                            next_rank[size],
                            chunks_per_bin * pattern.count,
                            chunks_per_bin,
                            sequence_id,
                            offset,
                        ),
                    )
                )
            )
            next_rank[size] += chunks_per_bin * pattern.count
            offset += chunks_per_bin * size
        sequence_id += pattern.count
    return pa.Table.from_pylist(slots, pa.schema(dict.fromkeys(columns, pa.int64())))


def _rank_by_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank the chunks of each length from 0. Frequent lengths are bucketed and ranked in parallel to avoid skew."""
    target_rows = max(_LEAST_BUCKET_ROWS, sum(histogram.values()) // _RANK_BUCKETS)
    bucket_rows = min(target_rows, limits.MAX_GROUP_ROWS.of(chunks.sparkSession))
    n_buckets = [
        math.ceil(histogram.get(size, 1) / bucket_rows)
        for size in range(max(histogram, default=0) + 1)
    ]
    key_columns = [F.col("row")[name] for name in ("doc_id", "piece")]
    bucket = F.pmod(
        F.xxhash64(*key_columns),
        F.get(nested_literal(n_buckets, "array<bigint>"), "length"),
    )
    chunks = chunks.where("length IS NOT NULL").withColumn("bucket", bucket)

    n_preceding = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - F.col("count")
    bucket_offsets = (
        chunks.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", n_preceding.alias("before"))
    )
    scalar_fields = [
        field.name
        for field in chunks.schema["row"].dataType
        if "<" not in field.dataType.simpleString()
    ]
    content_hash = F.xxhash64(*(F.col("row")[name] for name in scalar_fields))
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "bucket").orderBy(*key_columns, content_hash)
    )
    return chunks.join(bucket_offsets, ["length", "bucket"]).withColumn(
        "rank", F.col("before") + rank_in_bucket - 1
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build training rows ``(sequence_id, ids, segments)`` from packed chunks, which must include ``ids``.

    ``segments`` lists each chunk's ``(offset, length, doc_id, piece)``, for masking attention between chunks.
    """
    segment = F.struct("offset", "length", "doc_id", "piece").alias("segment")
    parts = F.sort_array(F.collect_list(F.struct(segment, "ids"))).alias("parts")
    sequences = (
        packed.where("sequence_id IS NOT NULL").groupBy("sequence_id").agg(parts)
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("parts.segment").alias("segments")
    )
