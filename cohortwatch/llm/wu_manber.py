"""Vectorised Wu-Manber multi-pattern search over byte strings.

See Wu and Manber, "A fast algorithm for multi-pattern searching" (1994). The text is split into stripes
with one cursor each, and all cursors advance in a single array operation.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cohortwatch.llm.batches import hash_windows, concat_ranges, slice_by_size

_STRIPE_BYTES = 512
_COMPARISON_BATCH_SIZE = 500_000

# The shortest pattern bounds the shift, so patterns are grouped at these length thresholds into separate tables.
_LENGTH_CLASSES = (8, 16, 32)
_MAX_PREFIX_BYTES = 128
_LEAST_TABLE_BITS, _MOST_TABLE_BITS = 12, 26

# Buckets with more than _CROWD patterns are split by rehashing each full pattern, up to _LONGEST_KEY bytes.
_CROWD, _LONGEST_KEY = 64, 512


class WuManberTables(NamedTuple):
    """Lookup tables over the first ``head`` bytes of a set of patterns, read in blocks of ``block`` bytes.

    ``shifts`` maps the hash of a window's last block to the distance to the next possible match.
    ``buckets`` holds the sorted suffix and prefix hashes of those bytes, and ``patterns`` the corresponding pattern ids.

    Patterns generated from one template share a prefix, which can overfill a bucket. The keys of such buckets go in
    ``crowded`` instead, and ``finer`` holds a ``(length, buckets, patterns)`` overflow table for each key length.
    """

    head: int
    block: int
    shifts: np.ndarray
    buckets: np.ndarray
    patterns: np.ndarray
    crowded: np.ndarray
    finer: list[tuple[int, np.ndarray, np.ndarray]]


def build_tables(
    pattern_data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[WuManberTables]:
    """Build lookup tables for the non-empty patterns at offsets ``starts`` in ``pattern_data``, a ``uint64_view``."""
    length_classes = np.searchsorted(_LENGTH_CLASSES, lengths, "right")
    all_tables = []
    for pattern_ids in (
        np.flatnonzero(length_classes == class_id)
        for class_id in np.unique(length_classes)
    ):
        prefix_len = min(int(lengths[pattern_ids].min()), _MAX_PREFIX_BYTES)
        block_len = min(prefix_len, 8, max(3, prefix_len // 2))
        table_bits = np.clip(
            (16 * len(pattern_ids) * prefix_len).bit_length(),
            _LEAST_TABLE_BITS,
            _MOST_TABLE_BITS,
        )
        shifts = np.full(1 << int(table_bits), prefix_len - block_len + 1, np.uint8)
        # Later blocks have smaller shifts, so overwriting earlier entries keeps the minimum.
        for offset in range(prefix_len - block_len + 1):
            shifts[
                _shift_table_indices(
                    pattern_data, starts[pattern_ids] + offset, block_len, shifts
                )
            ] = (prefix_len - block_len - offset)
        buckets, pattern_ids = _build_sorted_buckets(
            pattern_data, starts, pattern_ids, prefix_len, block_len
        )
        keys, sizes = np.unique(buckets, return_counts=True)
        in_small_bucket = np.repeat(sizes <= _CROWD, sizes)
        overflow_ids = pattern_ids[~in_small_bucket]
        key_lengths = np.minimum(lengths[overflow_ids], _LONGEST_KEY)
        overflow_tables = [
            (
                key_len,
                *_build_sorted_buckets(
                    pattern_data,
                    starts,
                    overflow_ids[key_lengths == key_len],
                    key_len,
                    block_len,
                ),
            )
            for key_len in np.unique(key_lengths).tolist()
        ]
        overflow_keys = keys[sizes > _CROWD]
        all_tables.append(
            WuManberTables(
                prefix_len,
                block_len,
                shifts,
                buckets[in_small_bucket],
                pattern_ids[in_small_bucket],
                overflow_keys,
                overflow_tables,
            )
        )
    return all_tables


def _build_sorted_buckets(
    pattern_data: np.ndarray,
    starts: np.ndarray,
    pattern_ids: np.ndarray,
    prefix_len: int,
    block_len: int,
) -> tuple[np.ndarray, np.ndarray]:
    buckets = _bucket_keys(pattern_data, starts[pattern_ids], prefix_len, block_len)
    order = np.argsort(buckets)
    return buckets[order], pattern_ids[order].astype(np.int32)


def search(
    text: np.ndarray,
    tables: WuManberTables,
    pattern_data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions and pattern ids of all matches, including overlapping ones.

    ``text`` and ``pattern_data`` must each be a ``uint64_view``.
    """
    n_bytes = len(text) - 1
    for positions, pattern_ids in find_candidates(text, tables):
        in_bounds = positions + lengths[pattern_ids] <= n_bytes
        positions = positions[in_bounds]
        pattern_ids = pattern_ids[in_bounds]
        is_match = _compare_bytes(
            text, positions, pattern_data, starts[pattern_ids], lengths[pattern_ids]
        )
        yield positions[is_match], pattern_ids[is_match]


def find_candidates(
    text: np.ndarray, tables: WuManberTables
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions and pattern ids that pass both the shift table and hash bucket filters."""
    n_bytes = len(text) - 1
    positions = _find_zero_shift_positions(text, n_bytes, tables)
    keys = _bucket_keys(text, positions, tables.head, tables.block)
    yield from _probe_buckets(positions, keys, tables.buckets, tables.patterns)
    positions = positions[np.isin(keys, tables.crowded)]
    for key_len, buckets, pattern_ids in tables.finer:
        positions = positions[positions + key_len <= n_bytes]
        if len(positions):
            keys = _bucket_keys(text, positions, key_len, tables.block)
            yield from _probe_buckets(positions, keys, buckets, pattern_ids)


def _probe_buckets(
    positions: np.ndarray,
    keys: np.ndarray,
    buckets: np.ndarray,
    pattern_ids: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    bucket_starts = np.searchsorted(buckets, keys)
    sizes = np.searchsorted(buckets, keys, "right") - bucket_starts
    for batch in slice_by_size(sizes, _COMPARISON_BATCH_SIZE):
        yield np.repeat(positions[batch], sizes[batch]), pattern_ids[
            concat_ranges(bucket_starts[batch], sizes[batch])
        ]


def _find_zero_shift_positions(
    text: np.ndarray, n_bytes: int, tables: WuManberTables
) -> np.ndarray:
    """Return the start offsets of the windows whose shift is zero."""
    n_windows = n_bytes - tables.head + 1
    cursors = np.arange(0, n_windows, _STRIPE_BYTES)
    ends = np.minimum(cursors + _STRIPE_BYTES, n_windows)
    candidates = [cursors[:0]]
    while len(cursors):
        shifts = tables.shifts[
            _shift_table_indices(
                text, cursors + tables.head - tables.block, tables.block, tables.shifts
            )
        ]
        candidates.append(cursors[shifts == 0])
        cursors = cursors + np.maximum(shifts, 1)
        is_active = cursors < ends
        cursors = cursors[is_active]
        ends = ends[is_active]
    return np.concatenate(candidates)


def _shift_table_indices(
    text: np.ndarray, positions: np.ndarray, block_len: int, shifts: np.ndarray
) -> np.ndarray:
    return hash_windows(text, positions, block_len) >> np.uint64(
        65 - len(shifts).bit_length()
    )


def _bucket_keys(
    text: np.ndarray, positions: np.ndarray, window_len: int, block_len: int
) -> np.ndarray:
    """Concatenate the hash of each window's last block with the hash of the preceding bytes to reduce collisions."""
    half_bits = np.uint64(32)
    suffix_hash = hash_windows(text, positions + window_len - block_len, block_len)
    prefix_hash = hash_windows(text, positions, window_len - block_len)
    return suffix_hash >> half_bits << half_bits | prefix_hash >> half_bits


def _compare_bytes(
    text: np.ndarray,
    positions: np.ndarray,
    pattern_data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return a mask of exact matches, comparing eight bytes at a time and stopping at each pair's first mismatch."""
    is_match = np.ones(len(positions), bool)
    pending = np.arange(len(positions))
    offset = 0
    while len(pending):
        remaining_bytes = lengths[pending] - offset
        difference = (
            text[positions[pending] + offset] ^ pattern_data[starts[pending] + offset]
        )
        is_match[pending] = (
            difference << (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
            == 0
        )
        pending = pending[is_match[pending] & (remaining_bytes > 8)]
        offset += 8
    return is_match
