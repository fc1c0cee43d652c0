"""Compile byte regular expressions to minimal deterministic finite automata (DFAs) stored as transition tables."""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np

from cohortwatch.llm.batches import Texts

START_STATE = 0

_LANE_BYTES = 1024
_MAX_STATES = 100_000

# Matches one regex token: a character class, an escape, a group opener, a counted quantifier, or a single byte.
_REGEX_TOKEN = re.compile(
    rb"(?s)\[\^?\]?(?:\\.|[^\]\\])*\]|\\x..|\\.|\((?:\?(?:[is]*:)?)?|\{(?:\d+|\d*,\d*)\}|."
)
_UNSUPPORTED_SYNTAX = re.compile(rb"[$^*+?]|\(\?|\\[0-9AbBZ]")
_QUANTIFIERS = {b"*": (0, None), b"+": (1, None), b"?": (0, 1)}


@dataclass(frozen=True)
class Automaton:
    """A DFA where ``moves[state, classes[byte]]`` is the next state and ``accepts[state, i]`` marks a pattern match.

    ``moves`` has one column per byte class, plus a final column for text boundaries that resets to ``START_STATE``.
    """

    classes: bytes
    moves: np.ndarray
    accepts: np.ndarray

    def states_after(self, texts: Texts) -> np.ndarray:
        """Return the DFA state after each byte, resetting at the start of each text.

        The bytes are split into lanes that are scanned in lockstep, each speculatively starting at
        ``START_STATE``. A mispredicted lane is rescanned until the states converge, usually immediately.
        """
        symbols = np.frombuffer(texts.data.tobytes().translate(self.classes), np.uint8)
        boundaries = texts.offsets[:-1]
        n_symbols = self.moves.shape[1]
        symbols = np.insert(symbols.astype(np.uint16), boundaries, n_symbols - 1)
        steps = (
            np.pad(symbols, (0, -len(symbols) % _LANE_BYTES))
            .reshape(-1, _LANE_BYTES)
            .T.copy()
        )
        states = np.empty(steps.shape, np.int32)
        transitions = self.moves.ravel()
        current = np.full(steps.shape[1], START_STATE, np.int32)
        for step_symbols, next_states in zip(steps, states):
            current = transitions.take(
                current * n_symbols + step_symbols, out=next_states, mode="clip"
            )
        states = states.T.ravel()[: len(symbols)]
        for pos in range(_LANE_BYTES, len(symbols), _LANE_BYTES):
            while pos < len(symbols) and states[pos] != (
                state := self.moves[states[pos - 1], symbols[pos]]
            ):
                states[pos] = state
                pos += 1
        return np.delete(states, boundaries + np.arange(len(boundaries)))


class AnchoredMatcher:
    """Find matches of a single pattern anchored at a given offset."""

    def __init__(self, pattern: bytes):
        automaton = compile_patterns([pattern])
        self._moves = automaton.moves[:, list(automaton.classes)].tolist()
        self._accepts = automaton.accepts[:, 0].tolist()
        sink_states = (
            state for state, row in enumerate(self._moves) if set(row) == {state}
        )
        self._dead = {state for state in sink_states if not self._accepts[state]}

    def ends(self, data: bytes, start: int, limit: int) -> Iterator[int]:
        """Yield the end offset of each match beginning at ``start``, in ascending order up to ``limit``."""
        state, pos = START_STATE, start
        while state not in self._dead:
            if self._accepts[state]:
                yield pos
            if pos == limit:
                return
            state = self._moves[state][data[pos]]
            pos = pos + 1


def compile_patterns(
    patterns: Sequence[bytes], backwards: bool = False, anywhere: bool = False
) -> Automaton:
    """Compile ``patterns`` into a single minimal DFA.

    Patterns use Python syntax, without anchors, lookarounds or backreferences. The DFA accepts when
    the entire input so far matches or, with ``anywhere``, when any suffix of it matches.
    With ``backwards`` it expects the bytes in reverse order.
    """
    nfa = _NFA(len(patterns), backwards)
    parsed = (
        _parse_alternatives(
            deque(_REGEX_TOKEN.findall(re.compile(pattern).pattern)), b""
        )
        for pattern in patterns
    )
    start = nfa.closure(
        [nfa.add(alternatives, final) for final, alternatives in enumerate(parsed)]
    )
    byte_masks = np.array(
        [np.ones(256, bool), *(mask for mask, _ in nfa.reads.values())]
    )
    _, class_bytes, classes = np.unique(
        byte_masks.T, axis=0, return_index=True, return_inverse=True
    )

    # Subset construction: each DFA state represents the set of NFA states reachable on the input so far.
    subsets = [start]
    state_ids = {start: START_STATE}
    transitions = []
    state_symbols = {
        state: np.flatnonzero(mask[class_bytes]).tolist()
        for state, (mask, _) in nfa.reads.items()
    }

    @cache
    def get_or_create_state(*targets: int) -> int:
        reachable = nfa.closure(targets) | start if anywhere else nfa.closure(targets)
        if state_ids.setdefault(reachable, len(subsets)) == len(subsets):
            subsets.append(reachable)
        return state_ids[reachable]

    for subset in subsets:
        targets_by_class = [[] for _ in class_bytes]
        for state in sorted(subset & state_symbols.keys()):
            for symbol in state_symbols[state]:
                targets_by_class[symbol].append(nfa.reads[state][1])
        transitions += (get_or_create_state(*targets) for targets in targets_by_class)
        if len(subsets) > _MAX_STATES:
            raise ValueError(
                f"The patterns need over {_MAX_STATES} states; use fewer counted repeats."
            )
    accepts = np.array(
        [[final in subset for final in range(len(patterns))] for subset in subsets],
        bool,
    )
    transitions, accepts = _minimise(
        np.reshape(transitions, (len(subsets), -1)), accepts
    )
    return Automaton(
        bytes(classes.tolist()),
        np.pad(transitions, ((0, 0), (0, 1)), constant_values=START_STATE),
        accepts,
    )


def _minimise(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize a DFA with Moore's algorithm, splitting state groups that differ in acceptance or transitions."""
    groups = np.zeros(len(transitions), np.int32)
    n_groups = 0
    while True:
        signatures = np.column_stack([accepts, groups, groups[transitions]]).astype(
            np.int32
        )
        packed_signatures = signatures.view(f"V{signatures[0].nbytes}").ravel()
        _, first_indices, groups = np.unique(
            packed_signatures, return_index=True, return_inverse=True
        )
        if len(first_indices) == n_groups:
            break
        n_groups = len(first_indices)
    representatives = np.sort(first_indices)
    new_state_ids = np.searchsorted(representatives, first_indices)[groups].astype(
        np.int32
    )
    return new_state_ids[transitions[representatives]], accepts[representatives]


class _RegexTerm(NamedTuple):
    """A mask of allowed bytes or a group of alternatives, repeated ``least`` to ``most`` times."""

    content: "np.ndarray | list[list[_Item]]"
    least: int
    most: int | None


def _parse_alternatives(tokens: deque[bytes], flags: bytes) -> list[list[_RegexTerm]]:
    """Consume tokens to the end of the current group and return its alternatives. Assumes a well-formed pattern."""
    alternatives = [[]]
    while tokens and (token := tokens.popleft()) != b")":
        if _UNSUPPORTED_SYNTAX.fullmatch(token):
            raise ValueError(
                f"A deterministic automaton cannot express {token.decode()} here."
            )
        if token == b"|":
            alternatives.append([])
        elif token.startswith(b"("):
            alternatives[-1].append(
                _RegexTerm(
                    _parse_alternatives(tokens, flags + token[2:-1]),
                    *_parse_quantifier(tokens),
                )
            )
        else:
            byte_regex = re.compile(b"(?%s:%s)" % (flags, token))
            mask = np.array(
                [bool(byte_regex.match(bytes([byte]))) for byte in range(256)]
            )
            alternatives[-1].append(_RegexTerm(mask, *_parse_quantifier(tokens)))
    return alternatives


def _parse_quantifier(tokens: deque[bytes]) -> tuple[int, int | None]:
    if tokens and tokens[0] in _QUANTIFIERS:
        return _QUANTIFIERS[tokens.popleft()]
    if tokens and tokens[0].startswith(b"{") and tokens[0].endswith(b"}"):
        bounds = tokens.popleft()[1:-1].split(b",")
        return int(bounds[0] or 0), int(bounds[-1]) if bounds[-1] else None
    return 1, 1


class _NFA:
    """An NFA built with Thompson's construction. State ``i`` is the accepting state of pattern ``i``."""

    def __init__(self, n_patterns: int, backwards: bool):
        self.jumps: list[list[int]] = [[] for _ in range(n_patterns)]
        self.reads: dict[int, tuple[np.ndarray, int]] = {}
        self._backwards, self._closures = backwards, {}

    def closure(self, states: Sequence[int]) -> frozenset[int]:
        """Return the byte-consuming and accepting states in the epsilon closure of ``states``."""
        return frozenset().union(*map(self._beyond, states))

    def _beyond(self, state: int) -> frozenset[int]:
        if state not in self._closures:
            visited, stack = {state}, [state]
            while stack:
                new_states = set(self.jumps[stack.pop()]) - visited
                visited |= new_states
                stack.extend(new_states)
            self._closures[state] = frozenset(s for s in visited if not self.jumps[s])
        return self._closures[state]

    def add(self, content: np.ndarray | list[list[_RegexTerm]], next_state: int) -> int:
        """Add a fragment that matches ``content`` once and continues to ``next_state``. Return its entry state."""
        if isinstance(content, np.ndarray):
            self.reads[len(self.jumps)] = content, next_state
            return self._place()
        return self._place(*(self._sequence(terms, next_state) for terms in content))

    def _sequence(self, terms: list[_RegexTerm], next_state: int) -> int:
        for term in terms if self._backwards else reversed(terms):
            next_state = self._repeat(term, next_state)
        return next_state

    def _repeat(self, term: _RegexTerm, next_state: int) -> int:
        entry = self._place(next_state)
        if term.most is None:
            self.jumps[entry].append(self.add(term.content, entry))
        else:
            for _ in range(term.most - term.least):
                entry = self._place(next_state, self.add(term.content, entry))
        for _ in range(term.least):
            entry = self.add(term.content, entry)
        return entry

    def _place(self, *epsilon_targets: int) -> int:
        self.jumps.append(list(epsilon_targets))
        return len(self.jumps) - 1
