"""Detect and mask passwords, keys and tokens.

All rules are compiled into one automaton that finds every match start in a single pass, so the cost per byte does
not grow with the number of rules. Full matching runs only from those start offsets. Each text is scanned by the
task that reads it, with no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartloom.llm.arrays import group_offsets
from chartloom.llm.automata import Automaton
from chartloom.llm.corpus import Columns, select_keyed_docs, map_batches
from chartloom.llm.words import text_bytes

_SPANS_SCHEMA = "spans array<struct<kind string, start bigint, end bigint, secret_start bigint, secret_end bigint>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule: a `secret` regex between a prefix regex (`lead`) and a literal suffix (`trail`).

    Matching is leftmost-longest, and matches of the same rule do not overlap. The secret starts after the longest
    prefix match. A match whose secret is shorter than `min_length` characters is dropped but still consumes its input.
    """

    kind: str
    secret: str
    min_length: int = 1
    lead: str = ""
    trail: str = ""

    @property
    def pattern(self) -> str:
        return f"({self.lead})({self.secret})" + "".join(
            rf"\x{byte:02x}" for byte in self.trail.encode()
        )


# Generic secrets: values assigned to credential-like names, access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        6,
        lead="""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    Rule("access", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "[0-9a-f]{24,}"),
)

_KEY_LABEL = "[A-Z ]*PRIVATE KEY( BLOCK)?-----"
_KEY_HEADERS = r"(\s+(Proc-Type|DEK-Info|Version|Comment):.*)*"

# Published credential formats: RFC 7468, RFC 7519, RFC 6750, RFC 7617, RFC 3986 and provider token prefixes.
RULES = (
    *BASE_RULES,
    Rule(
        "private-key",
        rf"-----BEGIN {_KEY_LABEL}{_KEY_HEADERS}[A-Za-z0-9+/=\\\s]*(-----END {_KEY_LABEL})?",
    ),
    Rule("web-token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]*", 30),
    Rule(
        "bearer",
        r"[\w.~+/-]+=*",
        16,
        lead="""(?i:authorization["']? *[:=] *["']?bearer +)""",
    ),
    Rule(
        "basic-auth",
        "[A-Za-z0-9+/]+=*",
        8,
        lead="""(?i:authorization["']? *[:=] *["']?basic +)""",
    ),
    Rule("url-password", r"[^\s/?#@]+", 3, lead=r"://[^\s/?#@:]*:", trail="@"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+|github_pat_\w+", 40),
    Rule("gitlab", r"glpat-[\w-]+", 26),
    Rule("google", r"AIza[\w-]+", 39),
    Rule("npm", "npm_[A-Za-z0-9]+", 40),
    Rule("slack", "xox[abeprs]-[A-Za-z0-9-]+", 24),
    Rule("stripe", "[rs]k_live_[A-Za-z0-9]+", 32),
)


class Span(NamedTuple):
    """Offsets of a match and its secret, in code points (zero-based, end-exclusive)."""

    kind: str
    start: int
    end: int
    secret_start: int
    secret_end: int


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return doc_id and the matched `spans` (see `Span`) for each row. Spans are sorted by start, then rule order.

    Texts are scanned in full. Null or empty text has no spans, and invalid UTF-8 is treated as U+FFFD.
    Spans from different rules may overlap. Every input row produces an output row, including duplicates and null ids.
    Other columns are ignored, and empty input returns no rows.
    """
    batch_fn = partial(_scan_batch, scanner=scanner_for(tuple(rules)))
    return map_batches(
        _sanitise_utf8(docs), batch_fn, f"doc_id bigint, {_SPANS_SCHEMA}"
    )


def mask_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "[{kind}]"
) -> DataFrame:
    """Like `find_secrets`, but also return `text` with secrets replaced by `mask`. Overlapping secrets share one mask."""
    batch_fn = partial(_mask_batch, scanner=scanner_for(tuple(rules)), mask=mask)
    return map_batches(
        _sanitise_utf8(docs), batch_fn, f"doc_id bigint, text string, {_SPANS_SCHEMA}"
    )


class Scanner:
    """A secret scanner that compiles its rules into automata."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        self.starts = Automaton.searching([rule.pattern for rule in rules])
        if self.starts.accepts[0].any():
            raise ValueError("a rule must not match the empty text")
        self._wholes = [Automaton.matching(rule.pattern) for rule in rules]
        self._leads = [Automaton.matching(rule.lead) for rule in rules]

    def scan(self, texts: Sequence[bytes]) -> list[list[Span]]:
        """Return the matched spans for each UTF-8 encoded text."""
        data = b"\xff".join(texts)
        text_offsets = group_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        states = self.starts.states_along(data[::-1])
        accept_indices = np.flatnonzero(self.starts.accepts.any(axis=1).take(states))[
            ::-1
        ]
        match_starts = len(data) - 1 - accept_indices
        rule_mask = self.starts.accepts[states[accept_indices]]
        matches_by_row = defaultdict(list)
        for rule_index in range(len(self.rules)):
            for offsets in self._matches(
                rule_index, data, match_starts[rule_mask[:, rule_index]]
            ):
                row = text_offsets.searchsorted(offsets[0], "right") - 1
                matches_by_row[row].append((rule_index, offsets - text_offsets[row]))
        return [
            self._spans(text, matches_by_row[row]) if row in matches_by_row else []
            for row, text in enumerate(texts)
        ]

    def _matches(
        self, rule_index: int, data: bytes, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the byte offsets of one rule's spans, skipping starts that fall inside the previous match."""
        next_index = 0
        suffix_length = len(self.rules[rule_index].trail.encode())
        while next_index < len(starts):
            start = int(starts[next_index])
            end = self._wholes[rule_index].longest_match(data, start, len(data))
            yield np.array(
                [
                    start,
                    end,
                    self._leads[rule_index].longest_match(
                        data, start, end - suffix_length
                    ),
                    end - suffix_length,
                ]
            )
            next_index = starts.searchsorted(end)

    def _spans(self, text: bytes, matches: list[tuple[int, np.ndarray]]) -> list[Span]:
        continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 2)
        spans = []
        for rule_index, offsets in matches:
            span = Span(
                self.rules[rule_index].kind,
                *(offsets - continuation_offsets.searchsorted(offsets)).tolist(),
            )
            if span.secret_end - span.secret_start >= self.rules[rule_index].min_length:
                spans.append(span)
        return sorted(spans, key=lambda span: span.start)


@cache
def scanner_for(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def _sanitise_utf8(docs: DataFrame) -> DataFrame:
    return select_keyed_docs(docs).selectExpr("doc_id", "make_valid_utf8(text) AS text")


def _scan_batch(batch: pa.RecordBatch, scanner: Scanner) -> Iterator[Columns]:
    yield {"doc_id": batch["doc_id"], "spans": scanner.scan(text_bytes(batch["text"]))}


def _mask_batch(
    batch: pa.RecordBatch, scanner: Scanner, mask: str
) -> Iterator[Columns]:
    def mask_text(text: str, spans: list[Span]) -> str:
        parts, cursor = [], 0
        for span in sorted(spans, key=lambda span: span.secret_start):
            if span.secret_start >= cursor:
                parts += [text[cursor : span.secret_start], mask.format(kind=span.kind)]
            cursor = max(cursor, span.secret_end)
        return "".join([*parts, text[cursor:]])

    for scan_result in _scan_batch(batch, scanner):
        yield scan_result | {
            "text": list(
                map(mask_text, batch["text"].to_pylist(), scan_result["spans"])
            )
        }
