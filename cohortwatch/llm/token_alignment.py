"""Align the tokens of two vocabularies on the same text using pointer jumping.

Cross-tokenizer distillation needs to know which tokens cover the same bytes. Tokens with overlapping byte spans
are linked, and a group is a connected component of those links. Each token points to the rightmost overlapping
token on the other side. Pointers stay within a group and lead to its end, where both sides share a byte offset,
so pointer jumping labels all groups in a batch in O(log n) iterations.
"""

from collections.abc import Iterator
from os import PathLike
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.llm.batches import (
    Texts,
    lengths_to_offsets,
    slice_by_size,
    to_struct_array,
)
from cohortwatch.llm.frames import SLICE_BYTES, text_bytes
from cohortwatch.llm.pieces import (
    PieceEncoder,
    load_processor,
    build_piece_byte_table,
    read_model,
)
from cohortwatch.llm.tokens import (
    Encoder,
    WordEncoder,
    split_at_shared_boundaries,
    load_tokenizer,
    read_vocabulary,
    get_token_bytes,
)

_SIDE_TYPE = "struct<ids: array<int>, ends: array<int>, groups: array<int>>"
ALIGNMENT_SCHEMA = f"a {_SIDE_TYPE}, b {_SIDE_TYPE}"

# Bytes of text aligned per batch, sized so the pointer arrays fit in the CPU cache.
_ALIGNED_BYTES = 256 * 1024


class _Tokens(NamedTuple):
    """A tokenised batch. Text ``i`` has ``ids[offsets[i]:offsets[i + 1]]``; ``spellings`` maps each id to its bytes."""

    ids: np.ndarray
    offsets: np.ndarray
    spellings: pa.Array

    def of_rows(self, rows: slice) -> "_Tokens":
        offsets = self.offsets[rows.start : rows.stop + 1]
        return _Tokens(
            self.ids[offsets[0] : offsets[-1]], offsets - offsets[0], self.spellings
        )


def align_tokens(
    documents: DataFrame,
    a_file: str | PathLike | None = None,
    b_file: str | PathLike | None = None,
) -> DataFrame:
    """Add an ``alignment`` column with the ``ids``, ``ends`` and ``groups`` of ``text`` for sides ``a`` and ``b``.

    ``a_file`` is a byte-level ``tokenizers`` vocabulary, whose input is prefixed with a space. ``b_file`` is a
    ``sentencepiece`` model, which adds that space itself. Special token strings are treated as plain text. Token
    ends are byte offsets into the space-prefixed text, and groups are numbered from 0 within each text.

    Null and empty texts yield no tokens, as do texts that fail to round-trip on either side, such as those containing
    U+2581. Rows are processed independently, with no shuffle. Very long texts are aligned in chunks split at word
    boundaries where both sides end a token, so peak memory stays close to the size of the result.
    """
    vocabulary = read_vocabulary(a_file)
    model = read_model(b_file)

    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(vocabulary)
        processor = load_processor(model)
        tokenizer.encode_special_tokens = True
        encoders = {
            Encoder(tokenizer): get_token_bytes(tokenizer),
            PieceEncoder(processor): build_piece_byte_table(processor),
        }
        for batch in map(Texts.of, batches):
            for texts in (
                _prepend_space(batch[rows])
                for rows in slice_by_size(batch.lengths, SLICE_BYTES)
            ):
                if len(texts) == 1 and len(texts.data) > SLICE_BYTES:
                    yield _align_in_chunks(texts.data, encoders)
                else:
                    yield from _iter_alignments(texts, encoders)

    return documents.withColumn(
        "alignment", F.arrow_udf(align, ALIGNMENT_SCHEMA)(text_bytes())
    )


def label_groups(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's group id, given the token end offsets of two tokenisations of the same bytes."""
    n_a = len(a_ends)
    a_to_b = _tokens_before_offsets(b_ends, a_ends)
    b_to_a = _tokens_before_offsets(a_ends, b_ends)
    # Tokens with the same end offset point at each other. Break the cycle by making the side A token a self-pointing root.
    is_root = b_ends[a_to_b] == a_ends
    successors = np.concatenate(
        [np.where(is_root, np.arange(n_a), n_a + a_to_b), b_to_a]
    )
    while not np.array_equal(next_successors := successors[successors], successors):
        successors = next_successors
    groups = (np.cumsum(is_root) - 1)[successors]
    return groups[:n_a], groups[n_a:]


def find_overlapping_tokens(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return both sides' indices for all overlapping token pairs, in order. Each overlap ends at one of its tokens' ends."""
    is_end = np.zeros(a_ends[-1] + 1 if len(a_ends) else 0, bool)
    is_end[a_ends] = is_end[b_ends] = True
    ends = np.flatnonzero(is_end)
    return _tokens_before_offsets(a_ends, ends), _tokens_before_offsets(b_ends, ends)


def _tokens_before_offsets(ends: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the token containing the byte before each offset."""
    is_end = np.zeros(ends[-1] + 1 if len(ends) else 0, np.int32)
    is_end[ends] = 1
    return np.cumsum(is_end, out=is_end)[offsets - 1].astype(np.intp)


def _prepend_space(texts: Texts) -> Texts:
    """Prepend a space to each non-empty text."""
    is_non_empty = texts.lengths > 0
    return Texts(
        np.insert(texts.data, texts.offsets[:-1][is_non_empty], ord(" ")),
        lengths_to_offsets(texts.lengths + is_non_empty),
    )


def _iter_alignments(
    texts: Texts, encoders: dict[WordEncoder, pa.Array]
) -> Iterator[pa.Array]:
    sides = [
        _Tokens(*encoder.encode(texts), token_bytes)
        for encoder, token_bytes in encoders.items()
    ]
    for rows in slice_by_size(texts.lengths, _ALIGNED_BYTES):
        yield _align_batch(texts[rows], *(side.of_rows(rows) for side in sides))


def _align_in_chunks(
    text: np.ndarray, encoders: dict[WordEncoder, pa.Array]
) -> pa.Array:
    """Align one text in chunks and concatenate the results, rebasing each chunk's byte offsets and group ids."""
    chunks = split_at_shared_boundaries(text, encoders, _ALIGNED_BYTES)
    n_groups = 0
    buffers = {
        side: {name: bytearray() for name in ("ids", "ends", "groups")} for side in "ab"
    }
    batches = (
        batch
        for rows in slice_by_size(chunks.lengths, SLICE_BYTES)
        for batch in _iter_alignments(chunks[rows], encoders)
    )
    for chunk_start, aligned in zip(
        chunks.offsets,
        (batch.take([i]) for batch in batches for i in range(len(batch))),
    ):
        alignment = aligned[0]
        base_offsets = {"ids": 0, "ends": chunk_start, "groups": n_groups}
        if not len(alignment["a"]["ids"]):
            return aligned
        for side, fields in buffers.items():
            for name, buffer in fields.items():
                buffer.extend(
                    (
                        alignment[side][name].values.to_numpy()
                        + np.int32(base_offsets[name])
                    ).tobytes()
                )
        n_groups += alignment["a"]["groups"][-1].as_py() + 1
    return to_struct_array(
        **{
            side: to_struct_array(
                **dict(zip(fields, map(_to_single_list_array, fields.values())))
            )
            for side, fields in buffers.items()
        }
    )


def _to_single_list_array(packed: bytearray) -> pa.Array:
    values = np.frombuffer(packed, np.int32)
    return pa.ListArray.from_arrays([0, len(values)], values)


def _align_batch(texts: Texts, *sides: _Tokens) -> pa.Array:
    token_bytes = [Texts.of(side.spellings.take(side.ids)) for side in sides]
    decoded_texts = (
        Texts(tokens.data, tokens.offsets[side.offsets]).to_arrow()
        for tokens, side in zip(token_bytes, sides)
    )
    is_lossless = pc.and_(
        *(pc.equal(decoded, texts.to_arrow()) for decoded in decoded_texts)
    ).to_numpy(zero_copy_only=False)

    token_masks = [np.repeat(is_lossless, np.diff(side.offsets)) for side in sides]
    ends = [
        np.cumsum(tokens.lengths[mask])
        for tokens, mask in zip(token_bytes, token_masks)
    ]
    text_starts = lengths_to_offsets(texts.lengths * is_lossless)[:-1]
    side_structs = []
    # Both sides end a token at the end of each text, so groups never span texts and the batch can be labelled at once.
    for side, mask, side_ends, groups in zip(
        sides, token_masks, ends, label_groups(*ends)
    ):
        token_counts = np.diff(side.offsets) * is_lossless
        offsets = lengths_to_offsets(token_counts)
        fields = {
            "ids": side.ids[mask],
            "ends": side_ends - np.repeat(text_starts, token_counts),
            "groups": groups
            - np.repeat(
                groups[offsets[:-1][token_counts > 0]], token_counts[token_counts > 0]
            ),
        }
        list_arrays = (
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in fields.values()
        )
        side_structs.append(to_struct_array(**dict(zip(fields, list_arrays))))
    return to_struct_array(**dict(zip("ab", side_structs)))
