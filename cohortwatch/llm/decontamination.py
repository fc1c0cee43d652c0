"""Detect benchmark contamination in a corpus using Wu-Manber search.

The benchmark's lookup tables are broadcast and the corpus is scanned once, without a shuffle. A benchmark over
the size limit is split into size-bounded shards, at the cost of one corpus scan per shard.
"""

import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.expressions import evaluate_once
from cohortwatch.llm import wu_manber
from cohortwatch.llm.batches import (
    Texts,
    lists_by_row,
    merge_spans,
    uint64_view,
    concat_ranges,
    slice_by_size,
    to_struct_array,
)
from cohortwatch.llm.frames import (
    SPANS_TYPE,
    text_bytes,
    make_text_udf,
    unique_column_name,
    with_fields,
)
from cohortwatch.operators.ordering import running_total, with_running_values
from cohortwatch.operators.skew import skew_aware_join
from cohortwatch.sources.workspace import stage

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# A shard's lookup tables use about ten times as much memory as its text.
SHARD_BYTES = 16 * 1024 * 1024

# Every ASCII character except digits and lowercase letters is a word separator.
_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NORMALIZATION_TABLE = re.sub(
    f"[{_SEPARATORS}]".encode(), b" ", bytes(range(256)).lower()
)

_WINDOWS_PER_PASSAGE = 1024
_OWNERS_PER_BATCH = 1_000_000
_MATCH_SCHEMA = f"n_words bigint, hit_spans {SPANS_TYPE}, item_ids array<string>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find word windows (n-grams) from ``benchmark(item_id, text)`` in the ``text`` of each document.

    Words are runs of ASCII letters, digits and non-ASCII characters; only ASCII letters are lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. Adds ``n_words``,
    ``hit_spans`` (maximal runs of matched words, end exclusive), ``item_ids`` (sorted, as strings), ``n_hit`` and
    ``contaminated``, which is true if ``n_hit`` is nonzero and at least ``min_hit_percent`` percent of ``n_words``.

    Null or empty text has no words in either input. Items with the same id are reported once, and a null
    item id becomes the empty string. Each document row is evaluated independently, regardless of its id.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    *remaining_shards, last_shard = _split_into_shards(
        _split_into_passages(benchmark, window_words), shard_bytes
    )
    results = with_fields(documents, _search_shard(last_shard, window_words))
    if remaining_shards:
        results = _search_remaining_shards(
            results, documents, remaining_shards, window_words
        )
    n_hit = F.aggregate(
        "hit_spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))
    return results.withColumns(
        {
            "item_ids": F.sort_array("item_ids"),
            "n_hit": n_hit,
            "contaminated": is_contaminated,
        }
    )


def decontaminate(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents that :func:`find_contamination` flags as contaminated, leaving the columns unchanged."""
    wrapped_documents = documents.select("text", F.struct("*").alias("row"))
    # Blank out the item ids: they are not needed here, and one window may belong to thousands of items.
    benchmark_without_ids = benchmark.select(F.lit("").alias("item_id"), "text")
    return (
        find_contamination(wrapped_documents, benchmark_without_ids, **options)
        .where("NOT contaminated")
        .select("row.*")
    )


def _split_into_passages(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Split items into overlapping passages of bounded length, so that every window falls in exactly one passage."""
    lowercased = F.translate(F.col("text").cast("string"), _UPPER, _UPPER.lower())
    words = evaluate_once(
        F.regexp_extract_all(lowercased, F.lit(f"[^{_SEPARATORS}]+"), 0)
    )
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(item_id.alias("item_id"), words.alias("words")).where(
        "size(words) > 0"
    )
    n_windows = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    passages = items.withColumn(
        "first", F.explode(F.sequence(F.lit(1), n_windows, F.lit(_WINDOWS_PER_PASSAGE)))
    )
    text = F.array_join(
        F.slice("words", "first", _WINDOWS_PER_PASSAGE + window_words - 1), " "
    )
    return passages.select("item_id", text.alias("text"))


def _split_into_shards(passages: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Split the passages into shards that each exceed ``shard_bytes`` by at most one passage."""
    passage_bytes = F.octet_length("item_id").cast("long") + F.octet_length("text")
    total_bytes = passages.agg(F.sum(passage_bytes)).first()[0] or 0
    if total_bytes <= shard_bytes:
        return [passages]
    with_totals = stage(
        with_running_values(
            passages.distinct(),
            ["item_id", "text"],
            reached=running_total(passage_bytes),
        )
    )
    shard_key = F.expr(f"(reached - 1) div {shard_bytes}")
    return [
        with_totals.where(shard_key == shard_id).drop("reached")
        for shard_id, in with_totals.select(shard_key).distinct().collect()
    ]


def _search_shard(shard: DataFrame, window_words: int) -> Column:
    index = shard.sparkSession.sparkContext.broadcast(
        _build_index(shard.toArrow(), window_words)
    )
    return make_text_udf(
        lambda texts: _find_matches(texts, **index.value), _MATCH_SCHEMA
    )(text_bytes())


def _search_remaining_shards(
    results: DataFrame, documents: DataFrame, shards: list[DataFrame], window_words: int
) -> DataFrame:
    """Scan the documents once per remaining shard and merge the matches into ``results``."""
    digest_column = unique_column_name(results, "_digest")
    temp_column = unique_column_name(results, "_more")

    def find_shard_matches(shard: DataFrame) -> DataFrame:
        matched = with_fields(
            documents.select("text"), _search_shard(shard, window_words)
        ).where("size(item_ids) > 0")
        return stage(
            matched.select(
                F.sha2(text_bytes(), 256).alias(digest_column), "hit_spans", "item_ids"
            ).distinct()
        )

    matches_agg = F.struct(
        *(
            F.flatten(F.collect_list(name)).alias(name)
            for name in ("hit_spans", "item_ids")
        )
    )
    shard_matches = stage(
        reduce(DataFrame.union, map(find_shard_matches, shards))
        .groupBy(digest_column)
        .agg(matches_agg.alias(temp_column))
    )
    joined = skew_aware_join(
        results.withColumn(digest_column, F.sha2(text_bytes(), 256)),
        shard_matches,
        digest_column,
        "left",
    )

    def concat_matches(name: str) -> Column:
        return F.concat(name, F.coalesce(F.col(temp_column)[name], F.array()))

    # With starts and ends sorted independently, a start begins a new merged span iff it exceeds the previous end.
    bounds = F.struct(
        *(
            F.sort_array(concat_matches("hit_spans")[bound]).alias(bound)
            for bound in ("start", "end")
        )
    )
    joined = joined.withColumn(
        "item_ids", F.array_distinct(concat_matches("item_ids"))
    ).withColumn(temp_column, evaluate_once(bounds))
    starts = F.col(temp_column)["start"]
    ends = F.col(temp_column)["end"]
    span_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    span_ends = F.filter(
        ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
    )
    merged_spans = F.zip_with(
        span_starts,
        span_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return joined.withColumn("hit_spans", merged_spans).drop(digest_column, temp_column)


def _normalize_words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize texts into one buffer of words delimited by single spaces, with a newline token around each text.

    Returns the ``uint64_view`` of the buffer, the positions of its spaces, and the index of the space before each
    text's first word, plus one trailing entry.
    """
    normalized = np.frombuffer(
        texts.data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
    )
    delimited = np.insert(
        normalized, np.repeat(texts.offsets, 3), list(b" \n ") * len(texts.offsets)
    )
    is_non_space = delimited != ord(" ")
    collapsed = delimited[is_non_space | np.concatenate([[True], is_non_space[:-1]])]
    spaces = np.flatnonzero(collapsed == ord(" "))
    return (
        uint64_view(collapsed),
        spaces,
        np.searchsorted(spaces, np.flatnonzero(collapsed == ord("\n"))),
    )


def _build_index(passages: pa.Table, window_words: int) -> dict:
    """Index the distinct space-padded windows: their spans in one buffer, Wu-Manber tables and benchmark items."""
    source, spaces, first_space = _normalize_words(Texts.of(passages["text"]))
    n_words = np.diff(first_space) - 1
    window_sizes = np.minimum(n_words, window_words)
    n_windows = n_words - window_sizes + 1
    first_words = concat_ranges(first_space[:-1], n_windows)
    starts, ends = (
        spaces[first_words],
        spaces[first_words + np.repeat(window_sizes, n_windows)] + 1,
    )

    data = source[:-1].astype(np.uint8).tobytes()
    pattern_to_id = {}
    pattern_id_iter = (
        pattern_to_id.setdefault(data[start:end], len(pattern_to_id))
        for start, end in zip(starts, ends)
    )
    pattern_ids = np.fromiter(pattern_id_iter, np.int64, len(starts))
    unique_idx = np.unique(pattern_ids, return_index=True)[1]
    starts, lengths = starts[unique_idx].astype(np.int32), (ends - starts)[
        unique_idx
    ].astype(np.int32)

    items = passages["item_id"].combine_chunks().dictionary_encode()
    pair_pattern_ids, pair_item_indices = _distinct_pairs(
        pattern_ids, np.repeat(items.indices.to_numpy(), n_windows)
    )
    return {
        "data": data + bytes(8),
        "starts": starts,
        "lengths": lengths,
        "tables": [
            tuple(tables) for tables in wu_manber.build_tables(source, starts, lengths)
        ],
        "owners": lists_by_row(
            pair_pattern_ids, len(unique_idx), pa.array(pair_item_indices, pa.int32())
        ),
        "item_ids": items.dictionary,
    }


def _find_matches(
    texts: Texts,
    data: bytes,
    starts: np.ndarray,
    lengths: np.ndarray,
    tables: list[tuple],
    owners: pa.Array,
    item_ids: pa.Array,
) -> pa.Array:
    text, spaces, first_space = _normalize_words(texts)
    source = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    searches = (
        wu_manber.search(
            text, wu_manber.WuManberTables(*fields), source, starts, lengths
        )
        for fields in tables
    )
    matches = [hits for search in searches for hits in search]
    positions, pattern_ids = np.concatenate(
        [np.empty((2, 0), np.int64), *matches], axis=1
    )

    def get_row_indices(word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(first_space, word_indices, "right") - 1

    first_words = np.searchsorted(spaces, positions)
    span_starts, span_ends = merge_spans(
        first_words, np.searchsorted(spaces, positions + lengths[pattern_ids] - 1)
    )
    span_rows = get_row_indices(span_starts)
    spans = to_struct_array(
        start=span_starts - first_space[span_rows],
        end=span_ends - first_space[span_rows],
    )

    item_rows, item_indices = _lookup_matched_items(
        *_distinct_pairs(get_row_indices(first_words), pattern_ids), owners
    )
    return to_struct_array(
        n_words=np.diff(first_space) - 1,
        hit_spans=lists_by_row(span_rows, len(texts), spans),
        item_ids=lists_by_row(item_rows, len(texts), item_ids.take(item_indices)),
    )


def _lookup_matched_items(
    rows: np.ndarray, pattern_ids: np.ndarray, owners: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text row, item index) pairs for the matched patterns.

    A shared passage repeats its items for every window, so the lookup is batched to bound memory use.
    """
    offsets = owners.offsets.to_numpy()
    pairs = [np.empty((2, 0), np.int64)]
    item_counts = offsets[pattern_ids + 1] - offsets[pattern_ids]
    for chunk in slice_by_size(item_counts, _OWNERS_PER_BATCH):
        pairs.append(
            _distinct_pairs(
                np.repeat(rows[chunk], item_counts[chunk]),
                owners.take(pattern_ids[chunk]).values.to_numpy(),
            )
        )
    return _distinct_pairs(*np.concatenate(pairs, axis=1))


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first << 32 | second), 1 << 32)
