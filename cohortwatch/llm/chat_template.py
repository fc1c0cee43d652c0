"""Chat turn template, with escaping to prevent special-token injection."""

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortwatch.llm.tokens import load_tokenizer


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a turn: ``opening``, role, ``separator``, text, ``closing``. Each marker is a single token.

    The loss mask selects the text of ``learnt_role`` turns. ``reserved`` lists the control strings of other
    common templates, which are also escaped so that they cannot be interpreted downstream.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    learnt_role: str = "assistant"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")

    @property
    def markers(self) -> list[str]:
        return [self.opening, self.separator, self.closing]

    def tokenizer(self, vocabulary: str) -> Tokenizer:
        """Load the tokenizer, appending any missing markers to its vocabulary as special tokens."""
        tokenizer = load_tokenizer(vocabulary)
        tokenizer.add_special_tokens(self.markers)
        return tokenizer

    def control_strings(self, vocabulary: str) -> list[str]:
        added_tokens = self.tokenizer(vocabulary).get_added_tokens_decoder().values()
        return sorted(
            {
                *self.reserved,
                *(token.content for token in added_tokens if token.special),
            }
        )

    def parse(self, formatted: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Parse formatted turns into their unescaped roles and texts."""
        body = pc.utf8_slice_codeunits(formatted, len(self.opening), -len(self.closing))
        parts = pc.split_pattern(body, self.separator, max_splits=1)
        return unescape(pc.list_element(parts, 0)), unescape(pc.list_element(parts, 1))


def escape(text: Column, control_strings: list[str]) -> Column:
    """Double each backslash and insert a backslash after the first character of each control string."""
    if any(len(control) < 2 or "\\" in control for control in control_strings):
        raise ValueError(
            "A control string needs at least two characters, and no backslash."
        )
    lookahead = "|".join(map(re.escape, ["\\", *control_strings]))
    # Prefilter on the leading characters: few texts contain one, and the check is far cheaper than the regex.
    may_need_escaping = reduce(
        or_,
        map(
            text.contains, sorted({control[0] for control in ["\\", *control_strings]})
        ),
    )
    return F.when(
        may_need_escaping, F.regexp_replace(text, f"(?s)(?={lookahead}).", r"$0\\")
    ).otherwise(text)


def unescape(texts: pa.Array) -> pa.Array:
    """Undo :func:`escape` on decoded texts."""
    return pc.replace_substring_regex(texts, r"(?s)\\(.)", r"\1")
