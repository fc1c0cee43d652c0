"""Compute exact token counts, distributing large documents across tasks using overlap resynchronisation.

A long text is split at fixed offsets, and each chunk is encoded with an overlap into the next. Tokens near a
chunk's edges may be wrong, so each chunk reports only its stable boundaries: positions where tokenisation provably
restarts. Adjacent chunks are spliced at their first shared stable boundary, and each counts the tokens on its own
side. Only chunks with no shared boundary are re-encoded, with a larger overlap. Chunks still unresolved at a
full-chunk overlap lie within a single word, so they are merged and encoded together.
"""

from collections.abc import Callable, Iterator
from functools import partial
from os import PathLike

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cohortwatch.llm.batches import Texts, slice_by_size
from cohortwatch.llm.frames import SLICE_BYTES, text_bytes
from cohortwatch.llm.pieces import (
    SPACE_MARK,
    load_processor,
    read_model,
    has_only_leading_spaces,
)
from cohortwatch.llm.tokens import (
    Encoder,
    splits_at_word_boundaries,
    load_tokenizer,
    read_vocabulary,
    resolve_vocabulary_path,
)
from cohortwatch.operators.skew import broadcast_if_small
from cohortwatch.sources.workspace import checkpoint, stage

CHUNK_BYTES = 32 * 1024
OVERLAP_BYTES = 256

_OVERLAP_GROWTH_FACTOR = 16
_TASK_BYTES = 8 * 1024 * 1024

# Maximum number of characters these tokenizers inspect on either side of a boundary, excluding special tokens.
_CONTEXT_CHARS = 4

# A chunk covers the bytes from ``start`` to ``stop``. It counts the tokens from ``enters`` characters after ``start``
# to ``leaves`` characters after ``stop``; each is null until that boundary is resolved.
_CHUNK_COLUMNS = ("row_key", "start", "stop", "enters", "leaves")

# Marks the start or end of a text, where no splicing is needed.
_EDGE_SENTINEL = -1

# ``head`` and ``tail`` map each stable boundary's character offset from the split point to the token count before it.
_BOUNDARIES_SCHEMA = "head map<int, int>, tail map<int, int>"


class _ByteLevelTokenizer:
    """Adapter for a ``tokenizers`` vocabulary.

    The pre-tokenizer regex splits text into words from left to right with no lookbehind, and each word is encoded
    independently. Two scans that start a word at the same position therefore agree from that position onwards.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = load_tokenizer(vocabulary)
        self._tokenizer.post_processor = None
        self._encoder = Encoder(self._tokenizer)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        may_overlap = any(
            token[0] in other[1:] for token in added_tokens for other in added_tokens
        )
        self.can_splice = splits_at_word_boundaries(self._tokenizer) and not may_overlap
        self.margin = _CONTEXT_CHARS + max(map(len, added_tokens), default=0)

    def count(self, texts: Texts) -> np.ndarray:
        return np.diff(self._encoder.encode(texts)[1])

    def read(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start offset in characters and whether tokenisation restarts there."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return (
            np.array([start for start, _ in encoding.offsets], int),
            np.diff(encoding.word_ids, prepend=-1) != 0,
        )


class _SentencePieceTokenizer:
    """Adapter for a ``sentencepiece`` model. Pieces have only leading spaces, so a space after a non-space starts a token."""

    margin = _CONTEXT_CHARS

    def __init__(self, model: bytes):
        self._processor = load_processor(model)
        self.can_splice = has_only_leading_spaces(self._processor)

    def count(self, texts: Texts) -> np.ndarray:
        return np.array(
            [
                len(self._processor.encode(text.decode(errors="replace")))
                for text in texts
            ],
            np.int64,
        )

    def read(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._processor.encode_as_offset_mapping(text)
        adjacent_pieces = zip(["", *encoding["pieces"]], encoding["pieces"])
        is_word_start = [
            piece.startswith(SPACE_MARK) and not previous.endswith(SPACE_MARK)
            for previous, piece in adjacent_pieces
        ]
        return np.array([start for start, _ in encoding["offsets"]], int), np.array(
            is_word_start, bool
        )


_ChunkTokenizer = _ByteLevelTokenizer | _SentencePieceTokenizer


def with_token_counts(
    documents: DataFrame,
    tokenizer_file: str | PathLike | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    overlap_bytes: int = OVERLAP_BYTES,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for the full ``text``, without inserting special tokens, padding or truncating.

    ``.model`` files are loaded with ``sentencepiece`` and all others with ``tokenizers``; each uses its default
    handling of special token strings. Texts of up to ``chunk_bytes`` are counted as one chunk, with no shuffle. The same
    applies to all texts if the tokenizer has no provably stable boundaries, e.g. because it normalises its input.

    Null texts get zero counts. Rows are counted independently regardless of id, and duplicates are preserved.
    """
    path = resolve_vocabulary_path(tokenizer_file)
    tokenizer_cls, read_definition = (
        (_SentencePieceTokenizer, read_model)
        if path.suffix == ".model"
        else (_ByteLevelTokenizer, read_vocabulary)
    )
    new_reader = partial(tokenizer_cls, read_definition(path))
    if not 0 < overlap_bytes <= chunk_bytes:
        raise ValueError("The overlap must be at least one byte, and at most a chunk.")

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = new_reader()
        for texts in map(Texts.of, batches):
            yield from (
                pa.array(tokenizer.count(texts[rows]))
                for rows in slice_by_size(texts.lengths, SLICE_BYTES)
            )

    sized_docs = documents.drop("n_bytes", "n_tokens").withColumn(
        "n_bytes", F.length(text_bytes()).cast("long")
    )
    needs_chunking = (F.col("n_bytes") > chunk_bytes) & new_reader().can_splice
    unchunked_docs = sized_docs.where(~needs_chunking).withColumn(
        "n_tokens", F.arrow_udf(count_tokens, "bigint")(text_bytes())
    )

    long_docs = stage(
        sized_docs.where(needs_chunking).selectExpr(
            "monotonically_increasing_id() AS row_key", "struct(*) AS row"
        )
    )
    if (n_long_bytes := long_docs.agg(F.sum("row.n_bytes")).first()[0]) is None:
        return unchunked_docs
    texts = long_docs.selectExpr(
        "row_key", "binary(make_valid_utf8(string(row.text))) AS text"
    )
    n_tasks = max(
        long_docs.sparkSession.sparkContext.defaultParallelism,
        n_long_bytes // _TASK_BYTES,
    )
    chunks = _count_tokens_by_chunk(
        texts, new_reader, chunk_bytes, overlap_bytes, n_tasks
    )
    totals = chunks.groupBy("row_key").agg(F.sum("n_tokens").alias("n_tokens"))
    return unchunked_docs.union(
        long_docs.join(totals, "row_key").select("row.*", "n_tokens")
    )


def _count_tokens_by_chunk(
    texts: DataFrame,
    new_reader: Callable[[], _ChunkTokenizer],
    chunk_bytes: int,
    overlap: int,
    n_tasks: int,
) -> DataFrame:
    """Split each row of ``texts(row_key, text)`` into chunks and return ``n_tokens`` per chunk."""
    stop_expr = f"least(start + {chunk_bytes}, length(text))"
    edges_expr = f"IF(start = 0, {_EDGE_SENTINEL}, NULL) AS enters, IF({stop_expr} = length(text), {_EDGE_SENTINEL}, NULL) AS leaves"
    starts_expr = f"sequence(0L, length(text) - 1, {chunk_bytes})"
    chunk_expr = f"struct(row_key, start, {stop_expr} AS stop, {edges_expr})"
    to_encode = texts.selectExpr(
        "text", f"transform({starts_expr}, start -> {chunk_expr}) AS chunks"
    )
    result = None
    while True:
        chunks = checkpoint(
            _resolve_chunk_boundaries(_encode(to_encode, new_reader, overlap, n_tasks))
        )
        resolved = chunks.where("n_tokens IS NOT NULL")
        result = result.union(resolved) if result else resolved
        pending = chunks.where("n_tokens IS NULL").select(*_CHUNK_COLUMNS)
        if pending.isEmpty():
            return result
        if overlap == chunk_bytes:
            pending = _merge_unresolved_chunks(pending)
        overlap = min(overlap * _OVERLAP_GROWTH_FACTOR, chunk_bytes)
        # A text is a single value of at most 2 GB, so the collected list of chunks is bounded.
        pending_by_row = pending.groupBy("row_key").agg(
            F.collect_list(F.struct(*_CHUNK_COLUMNS)).alias("chunks")
        )
        to_encode = texts.join(broadcast_if_small(pending_by_row), "row_key")


def _encode(
    wanted: DataFrame,
    new_reader: Callable[[], _ChunkTokenizer],
    overlap: int,
    n_tasks: int,
) -> DataFrame:
    """Extract the ``chunks`` of each ``text``, repartition them across tasks, and add ``head`` and ``tail``."""

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, chunks = Texts.of(batch["text"]), pa.RecordBatch.from_struct_array(
                batch["chunks"].flatten()
            )
            rows = batch["chunks"].value_parent_indices().to_numpy()
            starts, stops = (
                texts.offsets[rows] + chunks[column].to_numpy()
                for column in ("start", "stop")
            )
            ends = np.minimum(stops + overlap, texts.offsets[rows + 1])
            for batch_slice in slice_by_size(ends - starts, SLICE_BYTES):
                content = [
                    texts.data[start:end].tobytes()
                    for start, end in zip(starts[batch_slice], ends[batch_slice])
                ]
                yield chunks[batch_slice].append_column(
                    "content", pa.array(content, pa.binary())
                )

    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tokenizer = new_reader()
        for contents, sizes in batches:
            chunks = zip(Texts.of(contents), sizes.to_pylist())
            yield from (
                pa.array(
                    [_find_token_boundaries(tokenizer, *chunk, overlap)], arrow_type
                )
                for chunk in chunks
            )

    arrow_type = to_arrow_type(DataType.fromDDL(_BOUNDARIES_SCHEMA))
    schema = "row_key bigint, start bigint, stop bigint, enters int, leaves int, content binary"
    chunks = (
        wanted.select("text", "chunks")
        .mapInArrow(extract_chunks, schema)
        .repartition(n_tasks, "row_key", "start")
    )
    encoded = F.arrow_udf(encode, _BOUNDARIES_SCHEMA)(
        "content", F.col("stop") - F.col("start")
    )
    return chunks.select(*_CHUNK_COLUMNS, F.inline(F.array(encoded)))


def _find_token_boundaries(
    tokenizer: _ChunkTokenizer, content: bytes, chunk_bytes: int, overlap: int
) -> dict[str, list]:
    """Find the stable boundaries in a chunk and its overlap. A character split across chunks belongs to the earlier one."""
    text = content.decode(errors="ignore")
    split_offset = len(text) - len(content[chunk_bytes:].decode(errors="ignore"))
    starts, is_word_start = tokenizer.read(text)
    stable_indices = np.flatnonzero(
        is_word_start
        & (starts >= tokenizer.margin)
        & (starts <= len(text) - tokenizer.margin)
    )
    head = stable_indices[starts[stable_indices] < overlap]
    tail = stable_indices[starts[stable_indices] >= split_offset]
    end_boundary = (
        [(_EDGE_SENTINEL, len(starts))] if chunk_bytes == len(content) else []
    )
    return {
        "head": [(_EDGE_SENTINEL, 0), *zip(starts[head], head)],
        "tail": [*zip(starts[tail] - split_offset, tail), *end_boundary],
    }


def _resolve_chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Splice unresolved chunks at their first shared boundary, and count tokens for those with both ends resolved."""
    window = Window.partitionBy("row_key").orderBy("start")
    shared_boundary = F.array_min(
        F.array_intersect(F.map_keys("tail"), F.lead(F.map_keys("head")).over(window))
    )
    chunks = chunks.withColumn("leaves", F.coalesce("leaves", shared_boundary))
    chunks = chunks.withColumn(
        "enters", F.coalesce("enters", F.lag("leaves").over(window))
    )
    error_expr = "raise_error('A boundary that was stable has moved; the tokenizer is not deterministic.')"
    count_expr = f"IF(enters IS NULL OR leaves IS NULL, NULL, coalesce(tail[leaves] - head[enters], {error_expr}))"
    return chunks.selectExpr(*_CHUNK_COLUMNS, f"{count_expr} AS n_tokens")


def _merge_unresolved_chunks(chunks: DataFrame) -> DataFrame:
    """Merge consecutive chunks that are separated by unresolved boundaries."""
    run_id = F.count("enters").over(Window.partitionBy("row_key").orderBy("start"))
    boundary_aggs = [F.min("start"), F.max("stop"), F.max("enters"), F.max("leaves")]
    return (
        chunks.withColumn("run", run_id)
        .groupBy("row_key", "run")
        .agg(*boundary_aggs)
        .drop("run")
        .toDF(*_CHUNK_COLUMNS)
    )
