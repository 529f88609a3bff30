"""Secret scanning with a single automaton compiled from all rules.

One pass over the bytes finds the match end positions for every rule, regardless of the number of rules.
Only the matched bytes are rescanned to resolve each match's start and end offsets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staycast.llm.arrays import to_list_array, to_struct_array
from staycast.llm.automaton import SEPARATOR, START, compile_automaton
from staycast.llm.words import TextBytes, map_texts


@dataclass(frozen=True)
class SecretRule:
    """A secret pattern whose match, or capture ``group`` if set, must have at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    def holds(self, match: bytes) -> bool:
        secret = (
            re.fullmatch(self.pattern.encode(), match)[self.group] or b""
            if self.group
            else match
        )
        return len(secret.decode(errors="ignore")) >= self.min_length


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 18),
    # Enforce the minimum length in the pattern itself, because short hex sequences are very common.
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# The base rules plus the documented formats of common credentials.
RULES = (
    *BASE_RULES,
    SecretRule("github", r"gh[opsru]_[A-Za-z0-9]+", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 24),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", 39),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    SecretRule(
        "private_key",
        r"-----BEGIN (RSA |DSA |EC |OPENSSH |ENCRYPTED )?PRIVATE KEY-----",
    ),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)@", 6, 1),
)


def find_secrets(docs_df: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, each with a ``kind``, ``start`` and exclusive ``end``.

    Each rule selects its non-overlapping leftmost-longest matches, then drops those below its minimum length.
    Matches from different rules may overlap. Spans use code point offsets and are sorted by start, then by rule.
    Null text yields no spans. Rows are scanned independently without a shuffle, so IDs may be null or duplicated.
    """
    spans = map_texts(
        _SecretScanner(rules).scan,
        "array<struct<kind: string, start: bigint, end: bigint>>",
    )
    return docs_df.select("doc_id", spans.alias("spans"))


class _SecretScanner:
    def __init__(self, rules: Sequence[SecretRule]):
        self._combined = compile_automaton(
            [rule.pattern for rule in rules], shortest=True
        )
        self._tracers = [_MatchResolver(rule) for rule in rules]
        self._kinds = pa.array([rule.kind for rule in rules])

    def scan(self, texts: pa.Array) -> pa.ListArray:
        buffer = TextBytes(texts, SEPARATOR)
        states = self._combined.run(buffer.raw)
        accept_positions = np.flatnonzero((self._combined.accepts > 0).take(states))
        rule_masks = self._combined.accepts[states[accept_positions]]
        matches = [
            (start, rule_id, end)
            for rule_id, resolver in enumerate(self._tracers)
            for start, end in resolver.matches(
                buffer.raw, accept_positions[rule_masks >> rule_id & 1 > 0].tolist()
            )
        ]
        starts, rule_ids, ends = np.array(sorted(matches), np.int64).reshape(-1, 3).T
        char_starts, char_ends = buffer.code_points(np.array([starts, ends]))
        return to_list_array(
            to_struct_array(
                kind=self._kinds.take(rule_ids), start=char_starts, end=char_ends
            ),
            buffer.owners(starts),
            len(texts),
        )


class _MatchResolver:
    """Resolves one rule's candidate end positions into leftmost-longest matches."""

    def __init__(self, rule: SecretRule):
        self._rule = rule
        self._backward = compile_automaton([rule.pattern], backward=True)
        self._forward = compile_automaton([rule.pattern], anchored=True)

    def matches(
        self, data: bytes, accept_positions: list[int]
    ) -> Iterator[tuple[int, int]]:
        end = 0
        for start in reversed(list(self._starts(data, accept_positions))):
            if start >= end:
                end = self._longest(data, start)
                if self._rule.holds(data[start:end]):
                    yield start, end

    def _starts(self, data: bytes, accept_positions: list[int]) -> Iterator[int]:
        """Yield match start offsets by scanning backward from each end position until no partial match remains."""
        automaton, position = self._backward, len(data)
        for accept_position in reversed(accept_positions):
            if accept_position >= position:
                continue
            state = START
            for position in range(accept_position, -1, -1):
                state = automaton.transitions.item(
                    state, automaton.classes[data[position]]
                )
                if automaton.accepts.item(state):
                    yield position
                if state == START:
                    break

    def _longest(self, data: bytes, start: int) -> int:
        automaton = self._forward
        state = START
        end = start
        dead_state = automaton.transitions.item(START, automaton.classes[SEPARATOR[0]])
        for position in range(start, len(data)):
            state = automaton.transitions.item(state, automaton.classes[data[position]])
            if state == dead_state:
                break
            if automaton.accepts.item(state):
                end = position + 1
        return end
