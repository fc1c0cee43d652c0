"""Exact per-language counts of all frequent words and n-grams in a corpus.

The corpus is scanned once, and each block is dictionary-encoded against its own local vocabulary. The local word
counts are aggregated, frequent words are assigned global ids, and each block is joined to the ids of its own words
only. This avoids broadcasting the vocabulary and limits even the most common word to one row per block. Each block
then counts its n-grams in quotient filters, which are shuffled by key prefix and merged. Large corpora use several
merge levels so that filters do not become too small and no merge exceeds the block size.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortwatch.llm.batches import Texts, lengths_to_offsets
from cohortwatch.llm.frames import (
    estimate_num_partitions,
    iter_text_slices,
    stage_and_release,
    text_bytes,
)
from cohortwatch.llm.quotient_filters import QuotientFilter, KeySpace
from cohortwatch.operators.ordering import number_rows
from cohortwatch.sources.workspace import checkpoint, stage

UNKNOWN_LANGUAGE = "und"

BLOCK_BYTES = 16 * 1024 * 1024

# Maximum number of additional prefix bits by which each merge level partitions a filter.
FAN_OUT_BITS = 10

_KEYS_PER_MERGE = 2_000_000

# N-grams never cross a segment delimiter; blanks only separate words within a segment.
_SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
_BLANKS = b" \t"
_WORD_END = re.compile(b"[%s]" % re.escape(_SEGMENT_DELIMITERS + _BLANKS))

_LETTER, _BLANK, _PIECE_END = range(3)
_BYTE_CLASSES = bytes(
    (
        _PIECE_END
        if byte in _SEGMENT_DELIMITERS
        else _BLANK if byte in _BLANKS else _LETTER
    )
    for byte in range(256)
)

# Each block has one row per vocabulary entry, plus one row with all its ``codes``, the first ``n`` of which
# overlap the previous block.
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "code": pa.int32(),
        "lang": pa.string(),
        "word": pa.binary(),
        "n": pa.int64(),
    }
    | {"codes": pa.binary()}
)
_FILTER_SCHEMA = pa.schema(
    {"n_words": pa.int32(), "source": pa.int64()}
    | {
        name: pa.binary() if field_type is bytes else pa.int64()
        for name, field_type in QuotientFilter.__annotations__.items()
    }
)
_PHRASE_SCHEMA = pa.schema({"ids": pa.list_(pa.int64()), "n": pa.int64()})


@dataclass(frozen=True)
class NgramCounts:
    """Frequent ``words(id, lang, word, n)`` and ``phrases(ids, n)``, with overall word counts in ``totals(lang, n)``."""

    totals: DataFrame
    words: DataFrame
    phrases: DataFrame


def count_ngrams(
    documents: DataFrame,
    max_words: int,
    min_count: int,
    block_bytes: int = BLOCK_BYTES,
    fan_out_bits: int = FAN_OUT_BITS,
) -> NgramCounts:
    """Count the words and n-grams (2 to ``max_words`` words) that occur at least ``min_count`` times in a ``lang``.

    ASCII letters are lowercased. Each ``text`` is split into segments at ``.,;:!?`` and line breaks, then into words
    at spaces and tabs. N-grams never cross segments, and overlapping occurrences are all counted. Null text is
    treated as empty, a null language as ``und``, and duplicate rows are each counted. No other column is read. A text
    longer than ``block_bytes`` is split into blocks that are counted by different tasks; a word is never split.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("A phrase has at least two words, and occurs at least once.")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = documents.select(lang.alias("lang"), text_bytes().alias("text"))
    blocks = stage(
        texts.mapInArrow(
            partial(_encode_blocks, block_bytes, max_words),
            from_arrow_schema(_BLOCK_SCHEMA),
        )
    )

    block_vocab = blocks.where("word IS NOT NULL")
    word_counts = stage_and_release(
        block_vocab.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    )
    totals = checkpoint(word_counts.groupBy("lang").agg(F.sum("n").alias("n")))
    # An n-gram is never more frequent than its words, so words below min_count need no id.
    words = number_rows(
        word_counts.where(F.col("n") >= min_count), ["lang", "word"], name="id"
    )
    n_ids, n_occurrences = words.agg(F.count("*"), F.zeroifnull(F.sum("n"))).first()
    id_mapping = stage_and_release(
        block_vocab.join(words.drop("n"), ["lang", "word"]).select(
            "block", "code", "id"
        )
    )

    shard_bits = (
        estimate_num_partitions(documents.sparkSession, n_occurrences, _KEYS_PER_MERGE)
        - 1
    ).bit_length()
    counter = _NgramCounter(max_words, min_count, id_bits=max(n_ids.bit_length(), 1))
    levels = [*range(fan_out_bits, shard_bits, fan_out_bits), shard_bits]
    ngram_counts = counter.count(
        blocks.where("word IS NULL").select("block", "n", "codes"),
        id_mapping,
        levels[0],
    )
    for prefix_bits, next_bits in zip(levels, [*levels[1:], None]):
        # Until the prefix reaches shard_bits, salt each prefix into enough merge groups to make up the difference.
        salt = F.pmod(F.xxhash64("source"), F.lit(2 ** (shard_bits - prefix_bits)))
        ngram_counts = stage_and_release(
            counter.merge(ngram_counts.withColumn("source", salt), next_bits)
        )
    return NgramCounts(
        totals,
        words.selectExpr("id", "lang", "string(word) AS word", "n"),
        ngram_counts,
    )


def _encode_blocks(
    block_bytes: int, max_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode texts in blocks. ``codes`` packs each word as ``2 * code``, plus 1 if it continues a segment."""
    first_block_id = TaskContext.get().partitionId() << 32
    chunks = (
        (batch, *chunk)
        for batch, text_slice in iter_text_slices(batches, block_bytes)
        for chunk in _chunk_texts(text_slice, block_bytes, max_words)
    )
    for block_id, (batch, texts, n_overlap) in enumerate(chunks, first_block_id):
        words, n_words, is_continuation = _split_words(texts)
        words = words.dictionary_encode()
        langs = batch["lang"].dictionary_encode()
        word_langs = np.repeat(langs.indices.to_numpy(), n_words)
        n_langs = len(langs.dictionary)
        encoded = pa.array(
            words.indices.to_numpy().astype(np.int64) * n_langs + word_langs
        ).dictionary_encode()
        codes, (word_idx, lang_idx) = encoded.indices.to_numpy(), np.divmod(
            encoded.dictionary.to_numpy(), n_langs
        )
        counts = np.bincount(codes[n_overlap:], minlength=len(word_idx))
        vocab_columns = [
            np.arange(len(word_idx)),
            langs.dictionary.take(lang_idx),
            words.dictionary.take(word_idx),
            counts,
        ]
        yield pa.record_batch(
            [np.full(len(word_idx), block_id), *vocab_columns, pa.nulls(len(word_idx))],
            _BLOCK_SCHEMA.names,
        ).cast(_BLOCK_SCHEMA)
        packed = (2 * codes + is_continuation).astype("<u4").tobytes()
        yield pa.RecordBatch.from_pylist(
            [{"block": block_id, "n": n_overlap, "codes": packed}], _BLOCK_SCHEMA
        )


def _chunk_texts(
    texts: Texts, block_bytes: int, max_words: int
) -> Iterator[tuple[Texts, int]]:
    """Yield ``texts`` whole if they fit in a block. Otherwise they hold a single text, which is split at word boundaries.

    Each chunk starts with the preceding words needed for n-grams that cross the boundary, and is yielded with the
    number of those words. Anything entirely within this overlap is counted with the previous chunk.
    """
    if len(texts.data) <= block_bytes:
        yield texts, 0
        return
    overlap, start = [], 0
    while start < len(texts.data):
        word_end = _WORD_END.search(texts.data, start + block_bytes)
        stop = word_end.start() if word_end else len(texts.data)
        chunk = b" ".join([*overlap, texts.data[start:stop].tobytes()])
        yield Texts(np.frombuffer(chunk, np.uint8), np.array([0, len(chunk)])), len(
            overlap
        )
        last_segment = chunk[max(map(chunk.rfind, _SEGMENT_DELIMITERS)) + 1 :]
        overlap = last_segment.rsplit(None, max_words - 1)[1 - max_words :]
        start = stop


def _split_words(texts: Texts) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercased words, the word count per text, and whether each word continues the previous word's segment."""
    lowered = texts.data.tobytes().lower()
    classes = np.frombuffer(lowered.translate(_BYTE_CLASSES), np.uint8)
    classes = np.insert(classes, texts.offsets, _PIECE_END)
    is_letter = classes == _LETTER
    starts, ends = np.flatnonzero(is_letter[1:] != is_letter[:-1]).reshape(-1, 2).T
    is_continuation = np.ones(len(starts) + 1, bool)
    is_continuation[np.searchsorted(starts, np.flatnonzero(classes == _PIECE_END))] = (
        False
    )
    letters = np.frombuffer(
        lowered.translate(None, _SEGMENT_DELIMITERS + _BLANKS), np.uint8
    )
    n_words = np.diff(
        np.searchsorted(starts, texts.offsets + np.arange(len(texts) + 1))
    )
    return (
        Texts(letters, lengths_to_offsets(ends - starts)).to_arrow(),
        n_words,
        is_continuation[:-1],
    )


@dataclass(frozen=True)
class _NgramCounter:
    max_words: int
    min_count: int
    id_bits: int

    def count(
        self, blocks: DataFrame, id_mapping: DataFrame, prefix_bits: int
    ) -> DataFrame:
        """Count each block's n-grams into quotient filters, given the global ``id`` for each frequent word's code."""

        def count_block(block: pa.Table, block_mapping: pa.Table) -> pa.Table:
            packed = np.frombuffer(block["codes"][0].as_buffer(), "<u4")
            code_to_id = np.zeros(packed.max(initial=0) // 2 + 1, np.uint64)
            code_to_id[block_mapping["code"].to_numpy()] = block_mapping[
                "id"
            ].to_numpy()
            word_ids, rows = code_to_id[packed >> 1], []
            extends_ngram = np.append((packed & 1).astype(bool) & (word_ids > 0), False)
            starts = np.flatnonzero(word_ids)
            n_overlap = block["n"][0].as_py()
            for n_words in range(2, self.max_words + 1):
                starts = starts[extends_ngram[starts + n_words - 1]]
                key_space = KeySpace(n_words, self.id_bits)
                new_starts = starts[np.searchsorted(starts, n_overlap - n_words + 1) :]
                key_counts = key_space.count(
                    word_ids[new_starts + offset] for offset in range(n_words)
                )
                rows += _filters_to_rows(
                    key_space.filters(key_counts, prefix_bits),
                    n_words,
                    block["block"][0].as_py(),
                )
            return pa.Table.from_pylist(rows, _FILTER_SCHEMA)

        cogrouped = blocks.groupBy("block").cogroup(id_mapping.groupBy("block"))
        return cogrouped.applyInArrow(count_block, from_arrow_schema(_FILTER_SCHEMA))

    def merge(self, filters: DataFrame, next_bits: int | None) -> DataFrame:
        """Merge filters by source and prefix, then split by ``next_bits`` or, if it is None, emit the frequent n-grams."""

        def merge_group(group: pa.Table) -> pa.Table:
            n_words = group["n_words"][0].as_py()
            source = group["source"][0].as_py()
            key_space = KeySpace(n_words, self.id_bits)
            merged = key_space.merge(
                map(
                    QuotientFilter,
                    *(group[name].to_pylist() for name in QuotientFilter._fields),
                )
            )
            if next_bits is not None:
                return pa.Table.from_pylist(
                    _filters_to_rows(
                        key_space.filters(merged, next_bits), n_words, source
                    ),
                    _FILTER_SCHEMA,
                )
            keys, counts = merged.where(merged.counts >= self.min_count)
            ids = pa.ListArray.from_arrays(
                n_words * np.arange(len(counts) + 1), key_space.ids_of(keys).ravel()
            )
            return pa.table([ids, counts], schema=_PHRASE_SCHEMA)

        output_schema = from_arrow_schema(
            _PHRASE_SCHEMA if next_bits is None else _FILTER_SCHEMA
        )
        return filters.groupBy("n_words", "source", "prefix").applyInArrow(
            merge_group, output_schema
        )


def _filters_to_rows(
    filters: Iterable[QuotientFilter], n_words: int, source: int
) -> list[dict]:
    return [
        {"n_words": n_words, "source": source, **quotient_filter._asdict()}
        for quotient_filter in filters
    ]
