"""Encode and decode token ids using a ``tokenizers`` vocabulary file."""

import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable
from functools import reduce
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, decoders, pre_tokenizers

from cohortwatch.llm.batches import Texts, slice_by_size

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_MAX_LIST_BYTES = 64 * 1024
_MAX_CACHE_BYTES = 8 * 1024 * 1024
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# Bytes that terminate a word of ASCII letters, and the UTF-8 lead bytes of non-ASCII whitespace.
_WORD_TERMINATORS = b".,\n"
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

# Latin, Greek and Cyrillic characters that are classified as letters in every Unicode version.
_LETTERS_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-ҁ]+")

# Byte-level vocabularies map printable bytes to themselves and all others to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def resolve_vocabulary_path(
    path: str | os.PathLike | None, default: str = DEFAULT_VOCABULARY
) -> Path:
    """Return ``path``, falling back to the ``default`` file in the ``TOKENIZER_DIR`` directory."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default))


def read_vocabulary(path: str | os.PathLike | None = None) -> str:
    """Read the tokenizer definition. It is serialised with the job, so executors do not need a copy of the file."""
    return resolve_vocabulary_path(path).read_text(encoding="utf-8")


def load_tokenizer(vocabulary: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Disable the model's word cache: it outlives the model, so a long-lived worker would leak one cache per task.
    if hasattr(tokenizer.model, "_resize_cache"):
        tokenizer.model._resize_cache(0)
    return tokenizer


class WordEncoder(ABC):
    """Per-task text encoder. When tokens cannot span words, each word is encoded once and its ids are cached."""

    def __init__(self):
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. No special tokens are added."""
        split_offsets = self._cuts(texts)
        n_cached = len(self._words)
        words = pa.concat_arrays(
            [self._words, Texts(texts.data, split_offsets).to_arrow()]
        ).dictionary_encode()
        new_words = words.dictionary[n_cached:]
        slices = slice_by_size(Texts.of(new_words).lengths, _MAX_LIST_BYTES)
        encoded = (
            self._encode_each(new_words[rows].to_numpy(zero_copy_only=False))
            for rows in slices
        )
        ids = pa.concat_arrays(
            [self._ids, *(pa.array(batch, _TOKEN_IDS_TYPE) for batch in encoded)]
        )
        if words.dictionary.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._ids = words.dictionary, ids
        ids = ids.take(words.indices[n_cached:])
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(split_offsets, texts.offsets)
        ].astype(np.int64)

    @abstractmethod
    def _cuts(self, texts: Texts) -> np.ndarray:
        """Return ascending split offsets that no token spans, including all of ``texts.offsets``."""

    @abstractmethod
    def _encode_each(self, words: Iterable[bytes]) -> list[list[int]]:
        """Return the token ids of each segment between consecutive split offsets."""


class Encoder(WordEncoder):
    """The :class:`WordEncoder` for the ``tokenizers`` library."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._by_word = splits_at_word_boundaries(tokenizer)

    def _cuts(self, texts: Texts) -> np.ndarray:
        return _word_offsets(texts) if self._by_word else texts.offsets

    def _encode_each(self, words: Iterable[bytes]) -> list[list[int]]:
        """Encode each word. Letter-only words need no pre-tokenisation, so they are passed directly to the model."""
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        encoded = []
        for word in words:
            text = word.decode(errors="replace")
            if self._by_word and _LETTERS_PATTERN.fullmatch(text):
                encoded.append(
                    [
                        token.id
                        for token in tokenize(
                            word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                        )
                    ]
                )
            else:
                encoded.append(encode(text, add_special_tokens=False).ids)
        return encoded


class Decoder:
    """Decodes token ids to text. Byte-level tokens map to fixed bytes, so they are decoded with a lookup table."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._spellings = (
            get_token_bytes(tokenizer)
            if isinstance(tokenizer.decoder, decoders.ByteLevel)
            else None
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each ``ids[offsets[i]:offsets[i + 1]]`` to text, keeping special tokens."""
        if self._spellings is None:
            sequences = (ids[start:end].tolist() for start, end in pairwise(offsets))
            return pa.array(
                [
                    self._tokenizer.decode(sequence, skip_special_tokens=False)
                    for sequence in sequences
                ],
                pa.string(),
            )
        token_bytes = Texts.of(self._spellings.take(ids))
        return (
            Texts(token_bytes.data, token_bytes.offsets[offsets])
            .to_arrow()
            .cast(pa.string())
        )


def split_at_shared_boundaries(
    text: np.ndarray, encoders: Iterable[WordEncoder], chunk_bytes: int
) -> Texts:
    """Split one text into chunks of about ``chunk_bytes``, only at token boundaries guaranteed by every encoder."""
    split_offsets, encoders = [0], list(encoders)
    for start in range(chunk_bytes, len(text), chunk_bytes):
        data = text[start : start + chunk_bytes]
        window = Texts(data, np.array([0, len(data)]))
        split_offsets.extend(
            start
            + reduce(
                np.intersect1d, (encoder._cuts(window)[1:-1] for encoder in encoders)
            )[:1]
        )
    return Texts(text, np.array([*split_offsets, len(text)]))


def get_token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Return the bytes for each token id. Tokens with characters outside the byte-level alphabet are encoded as UTF-8."""
    vocabulary = tokenizer.get_vocab()
    alphabet = set(map(chr, _BYTE_TO_CODE_POINT))
    code_point_to_byte = {
        code_point: byte for byte, code_point in enumerate(_BYTE_TO_CODE_POINT)
    }
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = (
            token.translate(code_point_to_byte).encode("latin-1")
            if alphabet.issuperset(token)
            else token.encode()
        )
    return pa.array(token_bytes, pa.large_binary())


def splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer splits its input at every offset from :func:`_word_offsets`."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(
            set(token.content.encode()) & set(b" " + _WORD_TERMINATORS)
            for token in added_tokens
        )
    )


def _word_offsets(texts: Texts) -> np.ndarray:
    """Return split offsets between texts, before a word's leading space, and between a word and its terminator."""
    current_bytes = texts.data[:-1]
    next_bytes = texts.data[1:]
    is_non_space = (next_bytes > ord(" ")) & ~np.isin(
        next_bytes, np.frombuffer(_UNICODE_SPACE_LEAD_BYTES, np.uint8), kind="sort"
    )
    is_word_end = np.isin(
        next_bytes, np.frombuffer(_WORD_TERMINATORS, np.uint8), kind="sort"
    )
    follows_letter = (current_bytes | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[:-2] = (current_bytes == ord(" ")) & is_non_space
    is_boundary[1:-1] |= follows_letter & is_word_end
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
