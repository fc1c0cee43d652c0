"""Prefix-free parsing, and suffix sorting based on the parse.

A text is split into phrases that each run from one trigger string to the end of the next. No phrase suffix
longer than a trigger is then a prefix of another, so text suffixes can be ordered by their leading phrase
suffixes, with ties broken by the rest of the parse. See Boucher et al., "Prefix-free
parsing for building big BWTs", Algorithms for Molecular Biology 14 (2019).

A window is a trigger if its minimum rolling hash is at the first or last position, making it a closed syncmer
(Edgar, PeerJ 9, 2021). Unlike selecting hashes that are zero modulo some number, this bounds the gap between
triggers, so every string of ``span`` bytes contains the entire trigger that ends its first phrase.
"""

from typing import NamedTuple

import numpy as np

from cohortwatch.llm.batches import (
    HASH_MULTIPLIER,
    Texts,
    is_run_start,
    closed_syncmers,
    uint64_view,
    lengths_to_offsets,
    concat_ranges,
    sliding_windows,
)

# Compute rolling hashes in chunks that fit in the CPU cache.
_STRETCH_BYTES = 65_536


class Phrases(NamedTuple):
    """Phrases in text order, each with its row index, its byte range in the batch, and whether it ends in a trigger."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    closed: np.ndarray


class PrefixFreeParser:
    """Parses texts so that suffixes can be compared on their first ``span`` bytes."""

    def __init__(self, span: int):
        if span < 3:
            raise ValueError("Repeats must be at least 3 bytes long.")
        self.span = span
        self.gram = min(8, max(1, span // 4))
        self.trigger = (span + self.gram) // 2
        self.gap = self.trigger - self.gram

    def parse(self, texts: Texts) -> Phrases:
        is_phrase_start = self._triggers(texts.data)
        tail_lengths = np.minimum(texts.lengths, self.trigger - 1)
        is_phrase_start[
            concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)
        ] = False
        is_phrase_start[texts.offsets[:-1][texts.lengths > 0]] = True
        starts = np.flatnonzero(is_phrase_start)
        rows = texts.rows_at(starts)
        closed = ~np.roll(is_run_start(rows), -1)
        ends = np.where(
            closed, np.roll(starts, -1) + self.trigger, texts.offsets[rows + 1]
        )
        return Phrases(rows, starts, ends, closed)

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the positions where a trigger starts."""
        grams = uint64_view(data)
        is_trigger = np.zeros(len(data), bool)
        for start in range(0, len(data) - self.gap, _STRETCH_BYTES):
            chunk = grams[start : start + _STRETCH_BYTES + self.gap] & np.uint64(
                256**self.gram - 1
            )
            is_syncmer = closed_syncmers(
                (chunk * HASH_MULTIPLIER >> np.uint64(32)).astype(np.uint32), self.gap
            )
            is_trigger[start : start + len(is_syncmer)] = is_syncmer
        return is_trigger

    def sort_suffixes(
        self, excerpts: Texts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build the suffix array for suffixes of at least ``span`` bytes, which must start in their text's first phrase.

        Returns, in lexicographic order, each suffix's row index and start offset, and whether its first ``span``
        bytes differ from those of the previous suffix.
        """
        phrases = self.parse(excerpts)
        lengths = phrases.ends - phrases.starts
        phrase_bytes = sliding_windows(excerpts.data, self.span)[phrases.starts] * (
            np.arange(self.span) < lengths[:, None]
        )
        _, parse = np.unique(_as_strings(phrase_bytes), return_inverse=True)
        parse_ranks = _rank_parse_suffixes(parse, phrases.closed)

        first_phrases = np.flatnonzero(is_run_start(phrases.rows))
        _, unique_idx, entry_idx = np.unique(
            parse[first_phrases], return_index=True, return_inverse=True
        )
        entries = first_phrases[unique_idx]
        dictionary_ranks, suffix_offsets = self._rank_dictionary_suffixes(
            phrase_bytes[entries], lengths[entries]
        )

        counts = excerpts.lengths - self.span + 1
        rows = np.repeat(np.arange(len(excerpts)), counts)
        starts = concat_ranges(0, counts)
        leading_ranks = dictionary_ranks[suffix_offsets[entry_idx][rows] + starts]
        order = np.argsort(
            leading_ranks * len(parse) + parse_ranks[first_phrases + 1][rows]
        )
        rows, starts = rows[order], starts[order]

        is_new_prefix = is_run_start(leading_ranks[order])
        tied = np.flatnonzero(~is_new_prefix)
        windows = sliding_windows(excerpts.data, self.span)
        positions = excerpts.offsets[rows] + starts
        is_new_prefix[tied] = _as_strings(windows[positions[tied]]) != _as_strings(
            windows[positions[tied - 1]]
        )
        return rows, starts, is_new_prefix

    def _rank_dictionary_suffixes(
        self, dictionary: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rank of each phrase suffix longer than a trigger, and each phrase's offset into those ranks."""
        padded = np.pad(dictionary, ((0, 0), (0, self.gap)))
        counts = lengths - self.trigger
        suffixes = sliding_windows(padded.ravel(), self.span)[
            concat_ranges(np.arange(len(padded)) * padded.shape[1], counts)
        ]
        return np.unique(_as_strings(suffixes), return_inverse=True)[
            1
        ], lengths_to_offsets(counts)


def _rank_parse_suffixes(parse: np.ndarray, closed: np.ndarray) -> np.ndarray:
    """Rank the phrase sequence from each phrase to the end of its text, using prefix doubling."""
    sentinel = len(parse)
    ranks = parse
    next_idx = np.where(closed, np.arange(1, sentinel + 1), sentinel)
    while (next_idx < sentinel).any():
        ranks = np.unique(
            ranks * (sentinel + 1) + np.append(ranks + 1, 0)[next_idx],
            return_inverse=True,
        )[1]
        next_idx = np.append(next_idx, sentinel)[next_idx]
    return ranks


def _as_strings(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()
