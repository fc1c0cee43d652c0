"""Text batches stored in a contiguous byte array, and NumPy helpers for processing them in tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

# Fibonacci hashing constant (2**64 / golden ratio). Multiplying by it mixes all input bits into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class Texts:
    """A batch of texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a batch from an Arrow string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        )

    def __getitem__(self, rows: slice) -> "Texts":
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each byte position in ``data``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64)),
            pa.py_buffer(np.ascontiguousarray(self.data)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, schema)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def sliding_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Return a view whose row ``i`` holds the ``width`` bytes at offset ``i``, zero-padded past the end."""
    return sliding_window_view(np.concatenate([data, np.zeros(width, np.uint8)]), width)


def uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is the little-endian uint64 at byte offset ``i``."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def hash_windows(words: np.ndarray, positions: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` bytes at each position of a :func:`uint64_view`. The high bits are the best mixed."""
    hashes = np.zeros(len(positions), np.uint64)
    for offset in range(0, width, 8):
        unused_bits = np.uint64(8 * max(0, offset + 8 - width))
        hashes = (
            hashes
            ^ hashes >> np.uint64(29)
            ^ words[positions + offset] << unused_bits >> unused_bits
        ) * HASH_MULTIPLIER
    return hashes


def lists_by_row(rows: np.ndarray, n_rows: int, values: pa.Array) -> pa.Array:
    """Group ``values`` into one list per row. They must already be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def cut_out(texts: Texts, marks: pa.Array) -> pa.Array:
    """Remove the spans in ``marks`` from each text.

    Returns structs of ``n_bytes`` (original length), ``removed`` (merged spans) and ``kept`` (remaining bytes).
    """
    spans = marks.flatten()
    row_prefixes = marks.value_parent_indices().to_numpy() << 32
    starts, ends = merge_spans(
        *(row_prefixes | spans.field(bound).to_numpy() for bound in ("start", "end"))
    )
    rows = starts >> 32
    lengths = ends - starts
    starts = starts & 0xFFFFFFFF
    abs_starts = texts.offsets[rows] + starts
    boundaries = np.concatenate(
        [
            [0],
            np.column_stack([abs_starts, abs_starts + lengths]).ravel(),
            [len(texts.data)],
        ]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    offsets = (
        texts.offsets
        - lengths_to_offsets(lengths)[np.searchsorted(abs_starts, texts.offsets)]
    )
    removed = lists_by_row(
        rows, len(texts), to_struct_array(start=starts, end=starts + lengths)
    )
    return to_struct_array(
        n_bytes=texts.lengths,
        removed=removed,
        kept=Texts(texts.data[keep_mask], offsets).to_arrow(),
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair with union-find. ``roots`` maps each element to the smallest member of its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def closed_syncmers(hashes: np.ndarray, gap: int) -> np.ndarray:
    """Return a mask of the windows of ``gap + 1`` hashes whose minimum is at either end.

    At least one of any ``gap`` consecutive windows is selected.
    """
    window_min, covered = hashes, 0
    while covered < gap:
        step = min(covered + 1, gap - covered)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        covered = covered + step
    return (hashes[: len(window_min)] == window_min) | (hashes[gap:] == window_min)
