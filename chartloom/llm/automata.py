"""Compile multiple regular expressions into a single byte-level DFA.

Each character or character class in a pattern is an NFA position, and the reachable sets of positions become the
DFA states (Glushkov, 1961; Rabin and Scott, 1959). Equivalent states are then merged (Moore, 1956).
Position sets are stored as integer bitmasks.

Patterns must be ASCII and use a subset of Python's syntax: literals, escapes, character classes, `|`, groups,
`(?i:...)` and greedy quantifiers. Anchors, lookarounds and backreferences are rejected.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_
from typing import NamedTuple

import numpy as np

# The transition table is sent to every task. This limit caps it at 52 MB; exceeding the limit raises an error.
MAX_STATES = 50_000
LANE_BYTES = 500

_REGEX_TOKEN_PATTERN = re.compile(
    r"""(?P<open>\((?:\?i?:|(?!\?))) | (?P<close>\)) | (?P<bar>\|)
      | (?P<times>(?:[?*+]|\{\d+(?:,\d*)?\})(?![?+]))
      | (?P<atom>\[\^?\]?(?:\\.|[^\]\\])*\] | \\x[0-9a-fA-F]{2} | \\[dDsSwWfnrtv\W_] | [^\\^$(\[{?*+])""",
    re.VERBOSE | re.DOTALL,
)
_QUANTIFIER_SHORTHANDS = {"?": "{0,1}", "*": "{0,}", "+": "{1,}"}


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0, stored as `transitions[state, byte_class]` and `accepts[state, pattern]`."""

    classes: bytes
    transitions: np.ndarray
    accepts: np.ndarray

    @classmethod
    def matching(cls, pattern: str) -> "Automaton":
        """Build a DFA that scans forwards from a fixed offset and accepts wherever a match from that offset ends."""
        return _build_dfa(
            _PositionNfa([pattern], backwards=False), searching=False
        ).minimised()

    @classmethod
    def searching(cls, patterns: Sequence[str]) -> "Automaton":
        """Build a DFA that scans backwards and accepts a pattern wherever one of its matches starts."""
        return _build_dfa(
            _PositionNfa(patterns, backwards=True), searching=True
        ).minimised()

    def minimised(self) -> "Automaton":
        """Return the minimal equivalent DFA, using Moore's partition refinement."""
        groups = _factorize_rows(self.accepts)
        n_groups = 0
        while n_groups < (n_groups := groups.max() + 1):
            groups = _factorize_rows(
                np.column_stack([groups, groups[self.transitions]])
            )
        _, representatives = np.unique(groups, return_index=True)
        return Automaton(
            self.classes,
            groups[self.transitions[representatives]],
            self.accepts[representatives],
        )

    def states_along(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte.

        The data is split into lanes that are scanned in lockstep, each speculatively starting in state 0. A lane
        with the wrong start state is then rescanned until it converges with the first pass, usually in a few bytes.
        """
        n_lanes = -(-len(data) // LANE_BYTES)
        n_classes = self.transitions.shape[1]
        classes = data.translate(self.classes).ljust(n_lanes * LANE_BYTES, b"\0")
        steps = np.frombuffer(classes, np.uint8).reshape(n_lanes, LANE_BYTES).T.copy()
        lane_states = np.empty(steps.shape, np.int32)
        current = np.zeros(n_lanes, np.int32)
        for step, next_states in zip(steps, lane_states):
            current = self.transitions.take(
                current * n_classes + step, out=next_states, mode="clip"
            )
        states = lane_states.T.flatten()
        states_view, rows = memoryview(states), self._rows
        for lane_start in range(LANE_BYTES, len(states), LANE_BYTES):
            state = states_view[lane_start - 1]
            for offset in range(lane_start, lane_start + LANE_BYTES):
                if (state := rows[state][classes[offset]]) == states_view[offset]:
                    break
                states_view[offset] = state
        return states[: len(data)]

    def longest_match(self, data: bytes, start: int, stop: int) -> int:
        """Return the end offset of the longest accepted prefix of `data[start:stop]`, or `start` if there is none."""
        state, end, rows, (accepting, dead) = 0, start, self._rows, self._fates
        for offset in range(start, stop):
            state = rows[state][self.classes[data[offset]]]
            if accepting[state]:
                end = offset + 1
            elif dead[state]:
                break
        return end

    @cached_property
    def _rows(self) -> list[list[int]]:
        return self.transitions.tolist()

    @cached_property
    def _fates(self) -> tuple[list[bool], list[bool]]:
        accepting = self.accepts.any(axis=1)
        is_sink = (self.transitions == np.arange(len(accepting))[:, None]).all(axis=1)
        return accepting.tolist(), (is_sink & ~accepting).tolist()


class _Fragment(NamedTuple):
    """A subexpression's first and last position sets, and whether it matches the empty string."""

    first: int = 0
    last: int = 0
    optional: bool = True


class _PositionNfa:
    """A Glushkov NFA. For each position, `reads` holds the bytes it matches and `follow` holds its successors.

    No position matches the byte 0xFF. It never occurs in UTF-8, so it can be used as a text separator.
    """

    def __init__(self, patterns: Sequence[str], backwards: bool):
        self.reads: list[list[bool]] = []
        self.follow: list[int] = []
        self._backwards = backwards
        self.patterns = [self._pattern(pattern) for pattern in patterns]

    def _pattern(self, pattern: str) -> _Fragment:
        tokens = [
            (token.lastgroup, token[0])
            for token in _REGEX_TOKEN_PATTERN.finditer(pattern)
        ]
        depths = np.cumsum(
            [0, *((kind == "open") - (kind == "close") for kind, _ in tokens)]
        )
        if (
            not pattern.isascii()
            or "".join(text for _, text in tokens) != pattern
            or depths.min()
            or depths[-1]
        ):
            raise ValueError(f"{pattern!r} is not a plain regular expression in ASCII")
        return self._choice([*tokens, ("close", ")")], 0, re.NOFLAG)[0]

    def _choice(
        self, tokens: list[tuple[str, str]], index: int, flags: re.RegexFlag
    ) -> tuple[_Fragment, int]:
        """Parse an alternation up to the end of its group. Return the fragment and the next token index."""
        alternatives = [_Fragment()]
        while tokens[index][0] != "close":
            if tokens[index][0] == "bar":
                alternatives, index = [*alternatives, _Fragment()], index + 1
            else:
                fragment, index = self._repeated(tokens, index, flags)
                alternatives[-1] = self._joined(alternatives[-1], fragment)
        return (
            _Fragment(*(reduce(or_, values) for values in zip(*alternatives))),
            index + 1,
        )

    def _repeated(
        self, tokens: list[tuple[str, str]], index: int, flags: re.RegexFlag
    ) -> tuple[_Fragment, int]:
        """Parse an atom or group and its quantifier, if any. Each counted repetition gets its own positions."""
        fragment, next_index = self._single(tokens, index, flags)
        kind, quantifier = tokens[next_index]
        if kind != "times":
            return fragment, next_index
        bounds = (
            _QUANTIFIER_SHORTHANDS.get(quantifier, quantifier).strip("{}").split(",")
        )
        min_repeats = int(bounds[0])
        n_copies = int(bounds[-1] or max(int(bounds[0]), 1))
        if n_copies < max(min_repeats, 1):
            raise ValueError(f"{quantifier} allows no copy")
        copies = [
            fragment,
            *(self._single(tokens, index, flags)[0] for _ in range(n_copies - 1)),
        ]
        if not bounds[-1]:
            self._link(copies[-1], copies[-1])
        combined = _Fragment()
        for i in reversed(range(n_copies)):
            combined = self._joined(copies[i], combined)
            combined = combined._replace(optional=combined.optional or i >= min_repeats)
        return combined, next_index + 1

    def _single(
        self, tokens: list[tuple[str, str]], index: int, flags: re.RegexFlag
    ) -> tuple[_Fragment, int]:
        kind, text = tokens[index]
        if kind == "open":
            return self._choice(
                tokens, index + 1, re.IGNORECASE if "i" in text else flags
            )
        if kind != "atom":
            raise ValueError(f"{text} has nothing to repeat")
        atom = re.compile(text.encode(), flags)
        position_bit = 1 << len(self.follow)
        self.reads.append(
            [byte < 0xFF and bool(atom.fullmatch(bytes([byte]))) for byte in range(256)]
        )
        self.follow.append(0)
        return _Fragment(position_bit, position_bit, False), index + 1

    def _joined(self, left: _Fragment, right: _Fragment) -> _Fragment:
        if self._backwards:
            left, right = right, left
        self._link(left, right)
        first = left.first | right.first * left.optional
        last = right.last | left.last * right.optional
        return _Fragment(first, last, left.optional and right.optional)

    def _link(self, left: _Fragment, right: _Fragment) -> None:
        for position in _iter_set_bits(left.last):
            self.follow[position] |= right.first


def _build_dfa(nfa: _PositionNfa, searching: bool) -> Automaton:
    """Build a DFA by subset construction. With `searching`, every pattern can restart after each byte."""
    byte_masks = [
        sum(reads[byte] << position for position, reads in enumerate(nfa.reads))
        for byte in range(256)
    ]
    class_masks = list(dict.fromkeys(byte_masks))
    start_bit = 1 << len(nfa.follow)
    follow = [*nfa.follow, reduce(or_, (pattern.first for pattern in nfa.patterns), 0)]
    subsets = [start_bit]
    state_ids = {start_bit: 0}
    transitions = []
    for subset in subsets:
        successors = reduce(
            or_, (follow[position] for position in _iter_set_bits(subset)), 0
        )
        for class_mask in class_masks:
            if (
                target := successors & class_mask | start_bit * searching
            ) not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
            transitions.append(state_ids[target])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"the patterns need over {MAX_STATES} states; use fewer counted repeats"
            )
    accept_masks = [
        pattern.last | start_bit * pattern.optional for pattern in nfa.patterns
    ]
    accepts = np.array(
        [[bool(subset & mask) for mask in accept_masks] for subset in subsets], bool
    )
    table = np.array(transitions, np.int32).reshape(len(subsets), len(class_masks))
    return Automaton(bytes(map(class_masks.index, byte_masks)), table, accepts)


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (highest := mask.bit_length() - 1)
        mask ^= 1 << highest


def _factorize_rows(table: np.ndarray) -> np.ndarray:
    """Encode rows as integer codes, assigned from 0 in order of first appearance."""
    codes: dict[bytes, int] = {}
    return np.array(
        [codes.setdefault(row.tobytes(), len(codes)) for row in table], np.int32
    )
