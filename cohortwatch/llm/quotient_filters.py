"""Exact n-gram counts stored in counting quotient filters.

An n-gram's word ids are packed into a key, which is permuted so that its leading bits are uniformly distributed.
Those bits (the quotient) are stored implicitly as a position in a bitmap. The full remainder is stored and the
permutation is invertible, so unlike a hash-based filter, this one has no false positives and its keys can be
recovered. Entries are sorted by key, so filters can be merged or partitioned by prefix in a single pass. See
Pandey, Bender, Johnson and Patro, "A general-purpose counting filter: making every bit count" (SIGMOD 2017).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cohortwatch.llm.batches import (
    HASH_MULTIPLIER,
    is_run_start,
    lengths_to_offsets,
    concat_ranges,
)

_LIMB_BITS = 64

# Counters are varint-encoded with this many payload bits per byte. The high bit marks the last byte.
_DIGIT_BITS = 7
_LAST_DIGIT = 1 << _DIGIT_BITS


class Counts(NamedTuple):
    """Distinct permuted keys in ascending order, one per column of ``keys``, and their counts."""

    keys: np.ndarray
    counts: np.ndarray

    def where(self, selection: np.ndarray | slice) -> "Counts":
        return Counts(self.keys[:, selection], self.counts[selection])


class QuotientFilter(NamedTuple):
    """Serialized :class:`Counts` for the keys whose leading ``prefix_bits`` bits equal ``prefix``.

    Each key has one slot in ``remainders``, and slots with the same quotient form a run. The run of the i-th
    quotient in ``occupied`` ends at the i-th slot flagged in ``run_ends``. Filters are built in bulk, so there are
    no empty slots. Only slots flagged in ``repeated`` have a counter, which is variable-length.
    """

    prefix: int
    prefix_bits: int
    quotient_bits: int
    occupied: bytes
    run_ends: bytes
    repeated: bytes
    remainders: bytes
    counters: bytes


@dataclass(frozen=True)
class KeySpace:
    """Key encoding for n-grams of ``n_words`` word ids, each less than ``2**id_bits``.

    A key uses as many 64-bit limbs as needed, and no id is split across limbs. The permutation mixes all limbs into
    the first and leaves the rest unchanged, like one round of a Feistel network.
    """

    n_words: int
    id_bits: int

    @property
    def limb_bits(self) -> list[int]:
        ids_per_limb = _LIMB_BITS // self.id_bits
        return [
            self.id_bits * min(ids_per_limb, self.n_words - start)
            for start in range(0, self.n_words, ids_per_limb)
        ]

    def count(self, ids: Iterable[np.ndarray]) -> Counts:
        """Count n-grams, given one array of word ``ids`` per position in the n-gram."""
        limbs = [np.uint64(0)] * len(self.limb_bits)
        for (limb, shift), column in zip(self._places(), ids, strict=True):
            limbs[limb] = limbs[limb] | column.astype(np.uint64) << shift
        head = limbs[0] ^ self._digest(limbs[1:])
        for _ in range(2):
            head = self._folded(head * HASH_MULTIPLIER & self._mask)
        return _sum_by_key(np.array([head, *limbs[1:]]))

    def ids_of(self, keys: np.ndarray) -> np.ndarray:
        """Decode permuted ``keys`` into word ids, one n-gram per row."""
        head = keys[0]
        inverse = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**_LIMB_BITS))
        for _ in range(2):
            head = self._folded(head) * inverse & self._mask
        limbs = [head ^ self._digest(keys[1:]), *keys[1:]]
        ids = [
            limbs[limb] >> shift & np.uint64(2**self.id_bits - 1)
            for limb, shift in self._places()
        ]
        return np.column_stack(ids).astype(np.int64)

    def filters(self, key_counts: Counts, prefix_bits: int) -> Iterator[QuotientFilter]:
        """Yield one filter per distinct key prefix. ``prefix_bits`` is capped at the width of the first limb."""
        prefix_bits = min(prefix_bits, self.limb_bits[0])
        prefixes = key_counts.keys[0] >> np.uint64(self.limb_bits[0] - prefix_bits)
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(prefixes)), len(prefixes)]
        ):
            yield self._stored(
                key_counts.where(slice(start, end)), int(prefixes[start]), prefix_bits
            )

    def merge(self, filters: Iterable[QuotientFilter]) -> Counts:
        """Merge one or more ``filters``, summing counts by key."""
        keys, counts = zip(*map(self._entries, filters))
        return _sum_by_key(np.concatenate(keys, axis=1), np.concatenate(counts))

    @property
    def _mask(self) -> np.uint64:
        return np.uint64(2 ** self.limb_bits[0] - 1)

    def _places(self) -> list[tuple[int, np.uint64]]:
        """Return the limb index and bit offset of each word id."""
        positions = (
            divmod(word, _LIMB_BITS // self.id_bits) for word in range(self.n_words)
        )
        return [
            (limb, np.uint64(position * self.id_bits)) for limb, position in positions
        ]

    def _folded(self, head: np.ndarray) -> np.ndarray:
        """XOR the upper half of the bits into the lower half. This operation is its own inverse."""
        return head ^ head >> np.uint64((self.limb_bits[0] + 1) // 2)

    def _digest(self, limbs: Iterable[np.ndarray]) -> np.ndarray:
        digest = np.uint64(0)
        for limb in limbs:
            digest = (digest ^ digest >> np.uint64(29) ^ limb) * HASH_MULTIPLIER
        return digest >> np.uint64(_LIMB_BITS - self.limb_bits[0])

    def _remainder_bytes(self, implicit_bits: int) -> list[int]:
        head_bits, *tail_bits = self.limb_bits
        return [(bits + 7) // 8 for bits in (head_bits - implicit_bits, *tail_bits)]

    def _stored(
        self, key_counts: Counts, prefix: int, prefix_bits: int
    ) -> QuotientFilter:
        (head, *tail), counts = key_counts
        quotient_bits = min(len(counts).bit_length(), self.limb_bits[0] - prefix_bits)
        remainder_bits = self.limb_bits[0] - prefix_bits - quotient_bits
        quotients = (
            head >> np.uint64(remainder_bits) & np.uint64(2**quotient_bits - 1)
        ).astype(np.intp)
        occupied = np.zeros(2**quotient_bits, bool)
        occupied[quotients] = True
        flags = occupied, np.append(quotients[1:] != quotients[:-1], True), counts > 1
        limbs = zip(
            [head & np.uint64(2**remainder_bits - 1), *tail],
            self._remainder_bytes(prefix_bits + quotient_bits),
        )
        slots = np.hstack(
            [
                limb.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size]
                for limb, size in limbs
            ]
        )
        bit_vectors = (np.packbits(flag).tobytes() for flag in flags)
        return QuotientFilter(
            prefix,
            prefix_bits,
            quotient_bits,
            *bit_vectors,
            slots.tobytes(),
            _encode_counts(counts[counts > 1])
        )

    def _entries(self, qf: QuotientFilter) -> Counts:
        occupied, run_ends, repeated = map(
            _set_bit_positions, (qf.occupied, qf.run_ends, qf.repeated)
        )
        high_bits = np.repeat(occupied.astype(np.uint64), np.diff(run_ends, prepend=-1))
        high_bits |= np.uint64(qf.prefix << qf.quotient_bits)
        implicit_bits = qf.prefix_bits + qf.quotient_bits
        offsets = lengths_to_offsets(self._remainder_bytes(implicit_bits))
        slots = np.frombuffer(qf.remainders, np.uint8).reshape(
            len(high_bits), offsets[-1]
        )
        keys = np.zeros((len(offsets) - 1, len(high_bits)), "<u8")
        for limb, (start, end) in zip(keys, pairwise(offsets)):
            limb.view(np.uint8).reshape(-1, 8)[:, : end - start] = slots[:, start:end]
        keys[0] |= high_bits << np.uint64(self.limb_bits[0] - implicit_bits)
        counts = np.ones(len(high_bits), np.int64)
        counts[repeated] = _decode_counts(qf.counters)
        return Counts(keys, counts)


def _sum_by_key(keys: np.ndarray, counts: np.ndarray | None = None) -> Counts:
    """Aggregate counts by key. Keys passed with ``counts`` arrive in sorted runs, which a stable sort only merges."""
    if counts is None and len(keys) == 1:
        keys = np.sort(keys)
    else:
        order = np.lexsort(keys[::-1])
        keys, counts = keys[:, order], None if counts is None else counts[order]
    offsets = np.append(
        np.flatnonzero(np.any([is_run_start(limb) for limb in keys], axis=0)),
        keys.shape[1],
    )
    return Counts(
        keys[:, offsets[:-1]],
        np.diff(offsets if counts is None else lengths_to_offsets(counts)[offsets]),
    )


def _set_bit_positions(vector: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(vector, np.uint8)).view(bool))


def _encode_counts(counts: np.ndarray) -> bytes:
    n_digits = np.searchsorted(
        1 << np.arange(0, _LIMB_BITS - 1, _DIGIT_BITS), counts, "right"
    )
    digits = (
        np.repeat(counts, n_digits) >> _DIGIT_BITS * concat_ranges(0, n_digits)
    ) % _LAST_DIGIT
    digits[np.cumsum(n_digits) - 1] += _LAST_DIGIT
    return digits.astype(np.uint8).tobytes()


def _decode_counts(counters: bytes) -> np.ndarray:
    digits = np.frombuffer(counters, np.uint8).astype(np.int64)
    offsets = np.append(0, np.flatnonzero(digits >= _LAST_DIGIT) + 1)
    return np.diff(
        lengths_to_offsets(
            digits % _LAST_DIGIT << _DIGIT_BITS * concat_ranges(0, np.diff(offsets))
        )[offsets]
    )
