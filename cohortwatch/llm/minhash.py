"""Executor-side helpers for MinHash LSH banding of paragraphs, passage anchors and exact Jaccard similarity."""

import itertools
import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh64_intdigest

from cohortwatch.llm.batches import (
    HASH_MULTIPLIER,
    Texts,
    is_run_start,
    closed_syncmers,
    concat_ranges,
)

_SHINGLES_PER_BATCH = 4096
_ANCHOR_GRAM = 3


class Banding(NamedTuple):
    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two paragraphs with this similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def tune_bands(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Choose the most rows per band that still achieve ``recall`` at ``threshold``, to minimize false positives."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1], and the recall in (0, 1).")
    for rows in range(max_hashes, 0, -1):
        bands = (
            1
            if threshold == 1
            else math.ceil(
                math.log1p(-recall) / math.log1p(-max(threshold**rows, 1e-9))
            )
        )
        if bands * rows <= max_hashes:
            return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot give a recall of {recall} at a similarity of {threshold}."
    )


def anchor_word_count(passage_words: int) -> int:
    return (passage_words + _ANCHOR_GRAM + 1) // 2


class Words(NamedTuple):
    """Per-word arrays for a batch of texts: row index, byte span, hash and line span (including the newline)."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    line_starts: np.ndarray
    line_ends: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Words":
        lines = Texts(
            np.insert(texts.data, texts.offsets[1:], ord("\n")),
            texts.offsets + np.arange(len(texts) + 1),
        )
        is_space = (lines.data == ord(" ")) | (
            lines.data - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
        )
        starts, ends = np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T
        hashes = np.fromiter(
            map(xxh64_intdigest, lines.data.tobytes().lower().split()),
            np.uint64,
            len(starts),
        )
        line_offsets = np.append(0, np.flatnonzero(lines.data == ord("\n")) + 1)
        line_indices = np.repeat(
            np.arange(len(line_offsets) - 1),
            np.diff(np.searchsorted(starts, line_offsets)),
        )
        rows = lines.rows_at(line_offsets[:-1])[line_indices]
        row_offsets = lines.offsets[rows]
        line_ends = np.minimum(
            line_offsets[line_indices + 1] - row_offsets, texts.lengths[rows]
        )
        return cls(
            rows,
            starts - row_offsets,
            ends - row_offsets,
            hashes,
            line_offsets[line_indices] - row_offsets,
            line_ends,
        )

    def paragraphs(self, min_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and word count of each line with at least ``min_words`` words."""
        start_indices = np.flatnonzero(
            is_run_start(self.rows) | is_run_start(self.line_starts)
        )
        word_counts = np.diff(start_indices, append=len(self.rows))
        return (
            start_indices[word_counts >= min_words],
            word_counts[word_counts >= min_words],
        )

    def anchors(self, passage_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and word count of each anchor.

        Anchors are overlapping, content-defined n-grams. Every window of ``passage_words`` words contains one.
        """
        anchor_words = anchor_word_count(passage_words)
        start_indices = np.flatnonzero(
            closed_syncmers(self.shingles(_ANCHOR_GRAM), anchor_words - _ANCHOR_GRAM)
        )
        start_indices = start_indices[
            self.rows[start_indices] == self.rows[start_indices + anchor_words - 1]
        ]
        return start_indices, np.full(len(start_indices), anchor_words)

    def windows_around(
        self, passage_words: int, rows: np.ndarray, anchor_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and word count of each ``passage_words`` window containing a given anchor.

        Anchors are identified by their word offsets (``anchor_offsets``) within ``rows``.
        """
        row_starts, row_ends = (
            np.searchsorted(self.rows, rows, side) for side in ("left", "right")
        )
        min_starts = row_starts + np.maximum(
            anchor_offsets - (passage_words - anchor_word_count(passage_words)), 0
        )
        max_starts = np.minimum(row_starts + anchor_offsets, row_ends - passage_words)
        start_indices = np.unique(
            concat_ranges(min_starts, np.maximum(max_starts - min_starts + 1, 0))
        )
        return start_indices, np.full(len(start_indices), passage_words)

    def shingles(self, size: int) -> np.ndarray:
        """Return the hash of each shingle of ``size`` consecutive words."""
        hashes = np.zeros(max(0, len(self.hashes) - size + 1), np.uint64)
        for offset in range(size):
            hashes = (
                hashes
                ^ hashes >> np.uint64(29)
                ^ self.hashes[offset : offset + len(hashes)]
            ) * HASH_MULTIPLIER
        return hashes

    def band_keys(
        self,
        start_indices: np.ndarray,
        word_counts: np.ndarray,
        shingle_words: int,
        banding: Banding,
    ) -> np.ndarray:
        """Return one row of LSH band hashes per paragraph. Paragraphs must have at least ``shingle_words`` words."""
        shingles = np.append(
            self.shingles(shingle_words) >> np.uint64(32), np.uint64(0)
        ).astype(np.uint32)
        bounds = np.column_stack(
            [start_indices, start_indices + word_counts - shingle_words + 1]
        ).ravel()
        keys = np.empty((banding.bands, len(start_indices)), np.uint64)
        permuted = np.empty_like(shingles)
        for band in range(banding.bands):
            keys[band] = xxh64_intdigest(b"band", band)
            for row in range(banding.rows):
                # Multiplying by an odd number permutes the 32-bit hashes.
                np.multiply(
                    shingles,
                    np.uint32(xxh64_intdigest(b"%d" % band, row) >> 32 | 1),
                    out=permuted,
                )
                min_hashes = np.minimum.reduceat(permuted, bounds)[::2]
                keys[band] = (
                    keys[band] ^ keys[band] >> np.uint64(29) ^ min_hashes
                ) * HASH_MULTIPLIER
        return keys.T


def jaccard_matrix(
    left: Sequence[bytes], right: Sequence[bytes], shingle_words: int
) -> np.ndarray:
    """Return the exact pairwise Jaccard similarities of ``left`` and ``right``, using unhashed word shingles."""
    shingle_sets = [
        [_shingle_set(text, shingle_words) for text in side] for side in (left, right)
    ]
    if len(left) == 1 or len(right) == 1:
        intersection_sizes = np.array(
            [
                [len(left_set & right_set) for right_set in shingle_sets[1]]
                for left_set in shingle_sets[0]
            ]
        )
    else:
        intersection_sizes = _intersection_sizes(*shingle_sets)
    return intersection_sizes / (
        np.add.outer(*([len(shingles) for shingles in side] for side in shingle_sets))
        - intersection_sizes
    )


def _shingle_set(text: bytes, size: int) -> set[bytes]:
    words = text.lower().split()
    return set(map(b" ".join, zip(*(words[offset:] for offset in range(size)))))


def _intersection_sizes(left: list[set], right: list[set]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices over the shingles common to both sides."""
    common = set().union(*left) & set().union(*right)
    shingle_ids = dict(zip(common, itertools.count()))

    def to_coo_indices(side: list[set]) -> tuple[np.ndarray, np.ndarray]:
        columns_by_row = [
            np.fromiter(map(shingle_ids.get, shingles & common), np.int64)
            for shingles in side
        ]
        return np.repeat(
            np.arange(len(side)), [len(columns) for columns in columns_by_row]
        ), np.concatenate(columns_by_row)

    def build_incidence_matrix(
        n_rows: int, rows: np.ndarray, columns: np.ndarray, batch_start: int
    ) -> np.ndarray:
        matrix = np.zeros(
            (n_rows, min(_SHINGLES_PER_BATCH, len(common) - batch_start)), np.float32
        )
        in_batch = (batch_start <= columns) & (
            columns < batch_start + _SHINGLES_PER_BATCH
        )
        matrix[rows[in_batch], columns[in_batch] - batch_start] = 1
        return matrix

    sizes = np.zeros((len(left), len(right)))
    left_indices = to_coo_indices(left)
    right_indices = to_coo_indices(right)
    for batch_start in range(0, len(common), _SHINGLES_PER_BATCH):
        sizes += (
            build_incidence_matrix(len(left), *left_indices, batch_start)
            @ build_incidence_matrix(len(right), *right_indices, batch_start).T
        )
    return sizes
