"""Count linked token id pairs between two vocabularies, and score documents by how common their pairs are.

Each document is reduced to its distinct pairs of linked ids, which are staged once in packed form. Counts are
pre-aggregated map-side before the shuffle. The most frequent pairs are then broadcast, up to the broadcast size
limit. Only the rarer pairs go through a shuffle join, which therefore has no hot keys.
"""

import hashlib
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch import limits
from cohortwatch.llm.batches import (
    Texts,
    is_run_start,
    lists_by_row,
    lengths_to_offsets,
    slice_by_size,
    to_struct_array,
)
from cohortwatch.llm.frames import make_text_udf, with_fields
from cohortwatch.llm.token_alignment import find_overlapping_tokens
from cohortwatch.operators.skew import with_group_totals
from cohortwatch.sources.workspace import checkpoint, stage

SCORE_COLUMNS = (
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups_sha256",
)

# Bits per token id. A pair packs two ids into one integer, with its row index within the slice in the higher bits.
_ID_BITS = 22
_PAIR_BITS = 2 * _ID_BITS
_TOKENS_AT_ONCE = 2**18

_COUNT_BATCH_BYTES = 32 * 1024 * 1024
_BROADCAST_PAIR_BYTES = 17

_SUMMARY_SCHEMA = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs binary, times binary"
_WEIGHTS_SCHEMA = (
    "n_best bigint, count_sum bigint, rare array<struct<pair: bigint, times: bigint>>"
)


class _Side(NamedTuple):
    """One side of a batch of alignments, with ``ends`` and ``groups`` cumulative across rows."""

    ids: np.ndarray
    ends: np.ndarray
    groups: np.ndarray
    offsets: np.ndarray
    n_groups: np.ndarray

    @classmethod
    def of(cls, side: pa.StructArray) -> "_Side":
        ids, ends, groups = (field.flatten().to_numpy() for field in side.flatten())
        if ids.max(initial=0) >> _ID_BITS:
            raise ValueError(f"A vocabulary may have at most {2**_ID_BITS} ids.")
        token_counts = side.flatten()[0].value_lengths().fill_null(0).to_numpy()
        offsets = lengths_to_offsets(token_counts)
        n_bytes, n_groups = (
            np.append(0, values)[offsets[1:]] * (token_counts > 0)
            for values in (ends, groups + 1)
        )
        base_offsets = [
            np.repeat(lengths_to_offsets(totals)[:-1], token_counts)
            for totals in (n_bytes, n_groups)
        ]
        return cls(
            ids.astype(np.int64),
            ends + base_offsets[0],
            groups + base_offsets[1],
            offsets,
            n_groups,
        )

    @classmethod
    def parts_of(
        cls, side: pa.StructArray, start_groups: np.ndarray
    ) -> Iterator["_Side"]:
        """Split one row at each group in ``start_groups``, yielding each chunk as a standalone row."""
        ids, ends, groups = (field.flatten().to_numpy() for field in side.flatten())
        for start, end in pairwise([*np.searchsorted(groups, start_groups), len(ids)]):
            fields = {
                "ids": ids[start:end],
                "ends": ends[start:end] - (ends[start - 1] if start else 0),
                "groups": groups[start:end] - groups[start],
            }
            list_arrays = (
                pa.ListArray.from_arrays([0, len(values)], values)
                for values in fields.values()
            )
            yield cls.of(to_struct_array(**dict(zip(fields, list_arrays))))


class TokenLinks:
    """Link statistics for the ``alignment`` column from ``align_tokens``. Drop ``text`` first if it is not needed.

    Each row counts as a document regardless of id, so duplicates are counted separately. A null alignment has no tokens.
    """

    def __init__(self, aligned: DataFrame):
        def summarise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                token_counts = (
                    batch.flatten()[0]
                    .flatten()[0]
                    .value_lengths()
                    .fill_null(0)
                    .to_numpy()
                )
                for rows in slice_by_size(token_counts + 1, _TOKENS_AT_ONCE):
                    yield (
                        _summarise_in_chunks
                        if token_counts[rows.start] > _TOKENS_AT_ONCE
                        else _summarise_alignments
                    )(batch[rows])

        rows = (
            aligned.drop(*SCORE_COLUMNS)
            .select("*", F.arrow_udf(summarise, _SUMMARY_SCHEMA)("alignment"))
            .drop("alignment")
        )
        self._own = {f"own_{i}": name for i, name in enumerate(rows.columns[:-1])}
        self._rows = stage(rows.toDF(*self._own, "summary")).select(
            *self._own, "summary.*"
        )

    @cached_property
    def counts(self) -> DataFrame:
        """The document frequency (``n_documents``) of each linked ``(a_id, b_id)`` pair.

        ``is_best`` flags the most frequent pairs per ``a_id``, including ties. They map the first vocabulary to the second.
        """
        totals = (
            self._rows.select("pairs")
            .mapInArrow(_count_pairs, "pair bigint, n bigint")
            .groupBy("pair")
        )
        totals = checkpoint(totals.agg(F.sum("n").alias("n_documents")))
        pairs = totals.selectExpr(
            f"pair >> {_ID_BITS} AS a_id",
            f"pair % {2**_ID_BITS} AS b_id",
            "n_documents",
        )
        pairs_with_max = with_group_totals(pairs, ["a_id"], most=F.max("n_documents"))
        return checkpoint(
            pairs_with_max.selectExpr(
                "a_id", "b_id", "n_documents", "n_documents = most AS is_best"
            )
        )

    def scores(self) -> DataFrame:
        """Return the input rows with ``alignment`` replaced by ``SCORE_COLUMNS``.

        ``n_best`` counts the links whose pair has ``is_best`` set, and ``count_sum`` sums the document frequency of each
        link's pair. ``groups_sha256`` is the digest of each group's token ids, serialised as ``a1,a2|b1;a3|b2,b3``.
        Rows without tokens get zeros and an empty digest.
        """
        counts = self.counts.selectExpr(
            f"(a_id << {_ID_BITS}) + b_id AS pair", "n_documents", "is_best"
        )
        min_count = _min_broadcast_count(counts)
        frequent_pairs = (
            counts.where(F.col("n_documents") >= min_count).toArrow().sort_by("pair")
        )
        broadcast_pairs = counts.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in frequent_pairs.columns]
        )
        weights_udf = make_text_udf(
            lambda pairs, times: _compute_pair_weights(
                pairs, Texts.of(times), *broadcast_pairs.value
            ),
            _WEIGHTS_SCHEMA,
        )
        rows = with_fields(self._rows, weights_udf("pairs", "times")).drop(
            "pairs", "times"
        )
        if min_count > 1:
            rows = _with_rare_pair_scores(
                rows, counts.where(F.col("n_documents") < min_count)
            )
        return rows.select(*self._own, *SCORE_COLUMNS).toDF(
            *self._own.values(), *SCORE_COLUMNS
        )


def _summarise_alignments(alignments: pa.StructArray) -> pa.Array:
    a, b = map(_Side.of, alignments.flatten())
    digests = [
        hashlib.sha256(serialised[1:]).hexdigest() if serialised else ""
        for serialised in _serialise_groups(a, b)
    ]
    return _pack_summary(_alignment_sizes(a, b), digests, *_count_linked_pairs(a, b))


def _summarise_in_chunks(alignment: pa.StructArray) -> pa.Array:
    """Summarise one very long row like :func:`_summarise_alignments`, processing its groups in bounded chunks."""
    sizes = np.zeros((3, 1), np.int64)
    digest = hashlib.sha256()
    pairs = link_counts = np.empty(0, np.int64)
    groups = alignment[0]["a"]["groups"].values.to_numpy()
    start_groups = np.unique(groups[::_TOKENS_AT_ONCE])
    for i, (a, b) in enumerate(
        zip(*(_Side.parts_of(side, start_groups) for side in alignment.flatten()))
    ):
        (serialised,) = _serialise_groups(a, b)
        digest.update(serialised if i else serialised[1:])
        sizes += _alignment_sizes(a, b)
        chunk_pairs, chunk_counts, _ = _count_linked_pairs(a, b)
        pairs, inverse_indices = np.unique(
            np.concatenate([pairs, chunk_pairs]), return_inverse=True
        )
        link_counts = np.bincount(
            inverse_indices, np.concatenate([link_counts, chunk_counts])
        ).astype(np.int64)
    return _pack_summary(
        sizes, [digest.hexdigest()], pairs, link_counts, np.array([0, len(pairs)])
    )


def _pack_summary(
    sizes: np.ndarray,
    digests: list[str],
    pairs: np.ndarray,
    times: np.ndarray,
    offsets: np.ndarray,
) -> pa.Array:
    return to_struct_array(
        **dict(zip(("n_a", "n_b", "n_groups"), sizes)),
        n_links=np.diff(lengths_to_offsets(times)[offsets]),
        groups_sha256=pa.array(digests, pa.string()),
        pairs=Texts(pairs.astype("<i8").view(np.uint8), 8 * offsets).to_arrow(),
        times=Texts(times.astype("<u4").view(np.uint8), 4 * offsets).to_arrow(),
    )


def _alignment_sizes(a: _Side, b: _Side) -> np.ndarray:
    return np.array([np.diff(a.offsets), np.diff(b.offsets), a.n_groups], np.int64)


def _count_linked_pairs(
    a: _Side, b: _Side
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's sorted distinct pairs of linked ids, their occurrence counts, and the row offsets."""
    a_indices, b_indices = find_overlapping_tokens(a.ends, b.ends)
    n_links = np.diff(np.searchsorted(a_indices, a.offsets))
    row_prefixes = np.arange(len(a.offsets)) << _PAIR_BITS
    links = np.sort(
        np.repeat(row_prefixes[:-1], n_links)
        | a.ids[a_indices] << _ID_BITS
        | b.ids[b_indices]
    )
    run_starts = np.flatnonzero(is_run_start(links))
    return (
        links[run_starts] % 2**_PAIR_BITS,
        np.diff(run_starts, append=len(links)),
        np.searchsorted(links[run_starts], row_prefixes),
    )


def _serialise_groups(a: _Side, b: _Side) -> Iterator[bytes]:
    """Serialise each row as ``;a1,a2|b1;a3|b2``. Tokens use 8-byte slots: delimiter, digits and NUL padding, later stripped."""
    slots = np.empty(len(a.ids) + len(b.ids), "<u8")
    n_groups = a.n_groups.sum()
    a_group_offsets, b_group_offsets = (
        lengths_to_offsets(np.bincount(side.groups, minlength=n_groups))
        for side in (a, b)
    )
    for side, other_offsets, prefix in (
        (a, b_group_offsets[:-1], ";"),
        (b, a_group_offsets[1:], "|"),
    ):
        delimiters = np.where(
            is_run_start(side.groups), np.uint64(ord(prefix)), np.uint64(ord(","))
        )
        slots[np.arange(len(side.ids)) + other_offsets[side.groups]] = (
            _encode_ascii_digits(side.ids) << np.uint64(8) | delimiters
        )
    return (
        slots[start:end].tobytes().translate(None, b"\0")
        for start, end in pairwise(a.offsets + b.offsets)
    )


def _encode_ascii_digits(ids: np.ndarray) -> np.ndarray:
    id_counts = np.bincount(ids)
    digits = np.zeros(len(id_counts), "S8")
    digits[id_counts > 0] = np.flatnonzero(id_counts)
    return digits.view("<u8")[ids]


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for packed_pairs in (Texts.of(batch["pairs"]) for batch in batches):
        for rows in slice_by_size(packed_pairs.lengths, _COUNT_BATCH_BYTES):
            pairs, counts = np.unique(
                packed_pairs[rows].data.view("<i8"), return_counts=True
            )
            yield pa.record_batch({"pair": pairs, "n": counts})


def _min_broadcast_count(counts: DataFrame) -> int:
    """Return the power-of-two minimum document frequency that keeps pairs within the broadcast limit, or 1 if all fit."""
    remaining_capacity = (
        limits.MAX_BROADCAST_BYTES.of(counts.sparkSession) // _BROADCAST_PAIR_BYTES
    )
    for n_bits, n_pairs in sorted(
        counts.groupBy(F.length(F.bin("n_documents"))).count().collect(), reverse=True
    ):
        remaining_capacity -= n_pairs
        if remaining_capacity < 0:
            return 2**n_bits
    return 1


def _compute_pair_weights(
    packed_pairs: Texts,
    times: Texts,
    frequent_pairs: np.ndarray,
    n_documents: np.ndarray,
    is_best: np.ndarray,
) -> pa.Array:
    """Return each row's partial scores from ``frequent_pairs``, along with its unmatched (rare) pairs."""
    pairs = packed_pairs.data.view("<i8")
    times = times.data.view("<u4").astype(np.int64)
    offsets = packed_pairs.offsets // 8
    indices = np.searchsorted(frequent_pairs, pairs)
    is_matched = indices < len(frequent_pairs)
    is_matched[is_matched] = frequent_pairs[indices[is_matched]] == pairs[is_matched]
    indices, n_links, matched_offsets = (
        indices[is_matched],
        times[is_matched],
        lengths_to_offsets(is_matched)[offsets],
    )
    n_best, count_sum = (
        np.diff(lengths_to_offsets(n_links * values[indices])[matched_offsets])
        for values in (is_best, n_documents)
    )
    rare = np.flatnonzero(~is_matched)
    rare = lists_by_row(
        packed_pairs.rows_at(8 * rare),
        len(packed_pairs),
        to_struct_array(pair=pairs[rare], times=times[rare]),
    )
    return to_struct_array(n_best=n_best, count_sum=count_sum, rare=rare)


def _with_rare_pair_scores(rows: DataFrame, counts: DataFrame) -> DataFrame:
    rows = stage(rows.withColumn("row_key", F.monotonically_increasing_id()))
    links = (
        rows.select("row_key", F.inline("rare")).join(counts, "pair").groupBy("row_key")
    )
    rare_scores = links.agg(
        F.expr("sum(IF(is_best, times, 0)) AS more_best"),
        F.expr("sum(times * n_documents) AS more_sum"),
    )
    return rows.join(rare_scores, "row_key", "left").withColumns(
        {
            "n_best": F.expr("n_best + zeroifnull(more_best)"),
            "count_sum": F.expr("count_sum + zeroifnull(more_sum)"),
        }
    )
