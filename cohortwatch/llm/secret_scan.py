"""Detect and redact credentials using a single automaton for all rules.

The combined automaton scans each text once in reverse to determine which rules have a match starting at
each byte. Only those few candidates are then matched forwards to find their end offsets. The cost of the
reverse scan is independent of the number of rules, and no shuffle is required.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.llm.automata import START_STATE, AnchoredMatcher, compile_patterns
from cohortwatch.llm.batches import Texts, lists_by_row, merge_spans, to_struct_array
from cohortwatch.llm.frames import text_bytes, make_text_udf, with_fields


@dataclass(frozen=True)
class Rule:
    """A rule matching a ``secret`` of at least ``min_length`` characters immediately after its ``context``.

    Both are byte patterns. A rule's matches are leftmost-longest and non-overlapping. A match whose secret
    is too short is not reported, but still consumes its input.
    """

    kind: str
    secret: bytes
    min_length: int = 1
    context: bytes = b""


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        rb"[A-Za-z0-9+/_.=-]+",
        12,
        rb"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    Rule("access", rb"AKIA[A-Z0-9]+", 18),
    Rule("hex", rb"[0-9a-f]{16,}"),
)

# A private key spans its PEM BEGIN and END lines, regardless of indentation, quoting or escaping. If the END line
# is missing, the match covers the header and base64 lines that follow the BEGIN line.
_PEM_BOUNDARY = rb"-----%s [A-Z0-9 ]*PRIVATE KEY( BLOCK)?-----"
_PEM_BODY_AND_FOOTER = rb"(-{0,4}[^-])*" + _PEM_BOUNDARY % b"END"
_PEM_BODY_LINES = rb"""([ \t"',+]*([\r\n]|\\+[rn])[ \t"'>#*]*([A-Za-z-]+: [^\r\n\\]*|[A-Za-z0-9+/=]*))*"""

# Published key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        _PEM_BOUNDARY % b"BEGIN"
        + b"(%s|[A-Za-z0-9+/=]*%s)" % (_PEM_BODY_AND_FOOTER, _PEM_BODY_LINES),
    ),
    Rule("web_token", rb"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", 32),
    Rule("bearer", rb"[\w.~+/=-]+", 16, rb"(?i:authorization: *bearer) +"),
    Rule("url_login", rb"[^\s:/@]+:[^\s/@]+@", 4, rb"://"),
    Rule("github", rb"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack", rb"xox[abprs]-[A-Za-z0-9-]+", 24),
    Rule("stripe", rb"[rs]k_live_[A-Za-z0-9]+", 32),
    Rule("google", rb"AIza[\w-]+", 39),
)

RULES = BASE_RULES + FORMAT_RULES
MASK = "[REDACTED]"


def find_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, with_context: bool = False
) -> DataFrame:
    """Add a ``secrets`` column listing the ``(kind, start, end)`` of each secret in ``text``.

    If ``with_context`` is set, spans cover the whole match. Offsets are in code points, end-exclusive. Matches
    are sorted by start, with ties broken by the order of ``rules``; matches of different rules may overlap.
    Null or empty text has no matches. Each row is scanned independently.
    """
    scanner = _Scanner(rules, with_context)
    schema = "secrets array<struct<kind: string, start: bigint, end: bigint>>"
    return with_fields(documents, make_text_udf(scanner.describe, schema)(text_bytes()))


def redact_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, mask: str = MASK
) -> DataFrame:
    """Replace each maximal span of ``text`` covered by :func:`find_secrets` with ``mask``. Nulls are preserved."""
    scanner = _Scanner(rules)
    redacted = make_text_udf(
        lambda texts: scanner.mask(texts, mask.encode()), "binary"
    )(text_bytes())
    return documents.withColumn("text", F.coalesce(redacted.cast("string"), "text"))


class _Scanner:
    def __init__(self, rules: Sequence[Rule], with_context: bool = False):
        self._with_context = with_context
        self._rules = [
            (rule, AnchoredMatcher(rule.context), AnchoredMatcher(rule.secret))
            for rule in rules
        ]
        patterns = [b"(?:%s)(?:%s)" % (rule.context, rule.secret) for rule in rules]
        self._combined = compile_patterns(patterns, backwards=True, anywhere=True)
        if self._combined.accepts[START_STATE].any():
            raise ValueError("A rule must not match the empty text.")

    def describe(self, texts: Texts) -> pa.Array:
        starts, rule_indices, ends = self._scan(texts)
        rows = texts.rows_at(starts)
        continuation_bytes = np.flatnonzero(texts.data >> 6 == 0b10)
        row_starts, starts, ends = (
            pos - np.searchsorted(continuation_bytes, pos)
            for pos in (texts.offsets[rows], starts, ends)
        )
        kinds = pa.array([rule.kind for rule, *_ in self._rules], pa.string()).take(
            rule_indices
        )
        secrets = to_struct_array(
            kind=kinds, start=starts - row_starts, end=ends - row_starts
        )
        return to_struct_array(secrets=lists_by_row(rows, len(texts), secrets))

    def mask(self, texts: Texts, mask: bytes) -> pa.Array:
        """Return the redacted text for rows that contain secrets, and null for all other rows."""
        starts, _, ends = self._scan(texts)
        match_offsets = np.searchsorted(starts, texts.offsets)
        redacted = [None] * len(texts)
        for row in np.flatnonzero(np.diff(match_offsets)):
            row_matches = slice(match_offsets[row], match_offsets[row + 1])
            merged_starts, merged_ends = merge_spans(
                starts[row_matches], ends[row_matches]
            )
            gaps = zip(
                [texts.offsets[row], *merged_ends],
                [*merged_starts, texts.offsets[row + 1]],
            )
            redacted[row] = mask.join(
                texts.data[start:end].tobytes() for start, end in gaps
            )
        return pa.array(redacted, pa.binary())

    def _scan(self, texts: Texts) -> np.ndarray:
        """Return the starts, rule indices and ends of all secrets, sorted. Offsets index into ``texts.data``."""
        reversed_texts = Texts(texts.data[::-1], len(texts.data) - texts.offsets[::-1])
        states = self._combined.states_after(reversed_texts)[::-1]
        accepts = self._combined.accepts
        starts = np.flatnonzero(accepts.any(axis=1)[states])
        data = texts.data.tobytes()
        matches = [
            (start, rule_index, end)
            for rule_index in range(len(self._rules))
            for start, end in self._follow(
                rule_index, starts[accepts[states[starts], rule_index]], texts, data
            )
        ]
        return np.array(sorted(matches), np.int64).reshape(-1, 3).T

    def _follow(
        self, rule_index: int, starts: np.ndarray, texts: Texts, data: bytes
    ) -> Iterator[tuple[int, int]]:
        rule, context_matcher, secret_matcher = self._rules[rule_index]
        row_ends = texts.offsets[texts.rows_at(starts) + 1]
        index = 0
        while index < len(starts):
            row_end = int(row_ends[index])
            for start in reversed(
                list(context_matcher.ends(data, int(starts[index]), row_end))
            ):
                if (
                    end := max(secret_matcher.ends(data, start, row_end), default=None)
                ) is not None:
                    break
            if len(data[start:end].decode(errors="replace")) >= rule.min_length:
                yield (int(starts[index]) if self._with_context else start), end
            index = np.searchsorted(starts, end)
