"""Encode text as token ids using a ``sentencepiece`` model file."""

from collections.abc import Iterable
from os import PathLike

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from cohortwatch.llm.batches import Texts
from cohortwatch.llm.tokens import WordEncoder, resolve_vocabulary_path

DEFAULT_MODEL = "piece_bpe_32k.model"

# The marker SentencePiece uses to represent a space.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


def read_model(path: str | PathLike | None = None) -> bytes:
    """Read the serialised model. The bytes are shipped with the job, so executors do not need the file."""
    return resolve_vocabulary_path(path, DEFAULT_MODEL).read_bytes()


def load_processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def build_piece_byte_table(processor: SentencePieceProcessor) -> pa.Array:
    """Map each token id to its bytes: the UTF-8 piece with space markers as spaces, or the single byte for ``<0xHH>``."""
    piece_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace(SPACE_MARK, " ").encode()
        )
        for token_id, piece in enumerate(_pieces(processor))
    ]
    return pa.array(piece_bytes, pa.large_binary())


def has_only_leading_spaces(processor: SentencePieceProcessor) -> bool:
    """Return whether the model prepends a space to its input and no piece has a space after a non-space character."""
    adds_prefix_space = "".join(processor.encode("a", out_type=str)).startswith(
        SPACE_MARK
    )
    return adds_prefix_space and not any(
        SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in _pieces(processor)
    )


class PieceEncoder(WordEncoder):
    """The :class:`WordEncoder` for ``sentencepiece``. Texts must begin with the space that the model would add."""

    def __init__(self, processor: SentencePieceProcessor):
        super().__init__()
        self._processor = processor
        self._by_word = has_only_leading_spaces(processor)

    def _cuts(self, texts: Texts) -> np.ndarray:
        if not self._by_word:
            return texts.offsets
        is_space = texts.data == ord(" ")
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        # The model adds no prefix space to empty input, so keep a trailing space with the preceding word.
        is_boundary[texts.offsets[1:] - 1] = False
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_each(self, words: Iterable[bytes]) -> list[list[int]]:
        return self._processor.encode(
            [word[1:].decode(errors="replace") for word in words], num_threads=1
        )


def _pieces(processor: SentencePieceProcessor) -> list[str]:
    return processor.id_to_piece(list(range(processor.get_piece_size())))
