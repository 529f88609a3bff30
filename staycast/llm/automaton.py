"""Compile regular expressions into a single minimal deterministic finite automaton (DFA) over bytes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _compiler, _parser
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it is a safe delimiter between texts.
SEPARATOR = b"\xff"
START = 0

# Limits the size of the arrays sent to every task.
MAX_STATES = 100_000
MAX_EXPRESSIONS = 63

_TEXT_BYTES = bytes(range(SEPARATOR[0]))
_LANE_BYTES = 256


@dataclass(frozen=True)
class Automaton:
    """A table-driven DFA over byte equivalence classes.

    ``transitions[state, classes[byte]]`` is the next state. Bit ``i`` of ``accepts[state]`` is set
    if the state accepts pattern ``i``.
    """

    classes: bytes
    transitions: np.ndarray
    accepts: np.ndarray

    def run(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each input byte.

        The input is split into vectorized lanes that each run speculatively from the start state. Lanes
        whose actual initial state differs are then recomputed until they converge with the speculative run.
        """
        table = self.transitions.ravel()
        num_classes = self.transitions.shape[1]
        symbols = np.frombuffer(
            (data + SEPARATOR * (-len(data) % _LANE_BYTES)).translate(self.classes),
            np.uint8,
        )
        lane_symbols = np.ascontiguousarray(symbols.reshape(-1, _LANE_BYTES).T)
        states = np.empty(lane_symbols.shape, np.int32)
        current = np.full(lane_symbols.shape[1], START, np.int32)
        for step, symbol in enumerate(lane_symbols):
            current = states[step] = table.take(current * num_classes + symbol)
        states = states.T.ravel()
        unverified = np.arange(_LANE_BYTES, len(data), _LANE_BYTES)
        while len(unverified):
            corrected_states = table[
                states[unverified - 1] * num_classes + symbols[unverified]
            ]
            changed = corrected_states != states[unverified]
            states[unverified] = corrected_states
            unverified = unverified[changed & (unverified + 1 < len(data))] + 1
        return states[: len(data)]


def compile_automaton(
    patterns: Sequence[str],
    anchored: bool = False,
    backward: bool = False,
    shortest: bool = False,
) -> Automaton:
    """Compile patterns into a DFA that accepts at every position where a match ends.

    Patterns match UTF-8 bytes and support character classes, groups, alternation, greedy quantifiers
    and global flags. Anchors, lookarounds and backreferences raise ValueError.

    ``anchored`` requires matches to begin at the start of the input. ``backward`` reverses the patterns.
    ``shortest`` stops each match at its earliest possible end, which eliminates most states.
    """
    if not 0 < len(patterns) <= MAX_EXPRESSIONS:
        raise ValueError(f"an automaton takes 1 to {MAX_EXPRESSIONS} expressions")
    nfa = _GlushkovNfa(backward)
    fragments = [nfa.add(pattern) for pattern in patterns]
    if shortest:
        for position in _iter_set_bits(sum(fragment.last for fragment in fragments)):
            nfa.followers[position] = 0
    return _minimize_dfa(_subset_construction(nfa, fragments, anchored))


class _Fragment(NamedTuple):
    """An NFA fragment for a subexpression: whether it is nullable, and its first and last positions as bitsets."""

    optional: bool = True
    first: int = 0
    last: int = 0


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        yield (bitset & -bitset).bit_length() - 1
        bitset &= bitset - 1


class _GlushkovNfa:
    """A Glushkov NFA, with initial state 0 and one state per pattern position that consumes a byte."""

    def __init__(self, backward: bool):
        self._backward = backward
        self.followers = [0]
        self.readers = [0] * 256

    def add(self, pattern: str) -> _Fragment:
        fragment = self._sequence(_parser.parse(pattern.encode()))
        if fragment.optional:
            raise ValueError(f"{pattern!r} matches the empty text")
        self.followers[0] |= fragment.first
        return fragment

    def _then(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for position in _iter_set_bits(left.last):
            self.followers[position] |= right.first
        first = left.first | (right.first if left.optional else 0)
        return _Fragment(
            left.optional and right.optional,
            first,
            right.last | (left.last if right.optional else 0),
        )

    def _sequence(self, nodes: _parser.SubPattern) -> _Fragment:
        fragments = [self._node(node, nodes.state) for node in nodes]
        return reduce(
            self._then,
            reversed(fragments) if self._backward else fragments,
            _Fragment(),
        )

    def _node(self, node: tuple, parser_state: _parser.State) -> _Fragment:
        match node:
            case (_parser.LITERAL | _parser.NOT_LITERAL | _parser.IN | _parser.ANY, _):
                position_bit = 1 << len(self.followers)
                self.followers.append(0)
                for byte_match in _compiler.compile(
                    _parser.SubPattern(parser_state, [node])
                ).finditer(_TEXT_BYTES):
                    self.readers[byte_match.start()] |= position_bit
                return _Fragment(False, position_bit, position_bit)
            case (_parser.SUBPATTERN, (_, 0, 0, body)):
                return self._sequence(body)
            case (_parser.BRANCH, (_, branches)):
                return reduce(
                    lambda a, b: _Fragment(*(x | y for x, y in zip(a, b))),
                    map(self._sequence, branches),
                )
            case (_parser.MAX_REPEAT, (min_count, max_count, body)):
                copies = [
                    self._sequence(body)
                    for _ in range(
                        max(min_count, 1)
                        if max_count == _parser.MAXREPEAT
                        else max_count
                    )
                ]
                if max_count == _parser.MAXREPEAT:
                    self._then(copies[-1], copies[-1])
                optional_copies = [
                    copy._replace(optional=True) for copy in copies[min_count:]
                ]
                return reduce(
                    self._then, copies[:min_count] + optional_copies, _Fragment()
                )
        raise ValueError(f"an automaton cannot express {node[0]}")


def _subset_construction(
    nfa: _GlushkovNfa, fragments: list[_Fragment], anchored: bool
) -> Automaton:
    alphabet = list(dict.fromkeys(nfa.readers))
    subsets = [1]
    state_ids = {1: START}
    transitions = []
    for subset in subsets:
        reachable = reduce(
            int.__or__,
            (nfa.followers[position] for position in _iter_set_bits(subset)),
            0,
        )
        targets = [reachable & symbol_mask | (not anchored) for symbol_mask in alphabet]
        for target in targets:
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"the expressions need over {MAX_STATES} states; avoid long counted repeats"
            )
        transitions.append([state_ids[target] for target in targets])
    accepts = [
        sum(1 << i for i, fragment in enumerate(fragments) if subset & fragment.last)
        for subset in subsets
    ]
    return Automaton(
        bytes(map(alphabet.index, nfa.readers)),
        np.array(transitions),
        np.array(accepts),
    )


def _minimize_dfa(dfa: Automaton) -> Automaton:
    """Minimize a DFA with Moore's algorithm, refining groups of states until each holds only equivalent states."""
    groups, num_groups = dfa.accepts, 0
    while True:
        group_ids: dict[bytes, int] = {}
        signatures = np.column_stack([groups, groups[dfa.transitions]])
        groups = np.array(
            [group_ids.setdefault(row.tobytes(), len(group_ids)) for row in signatures],
            np.int32,
        )
        if len(group_ids) == num_groups:
            representatives = np.unique(groups, return_index=True)[1]
            return Automaton(
                dfa.classes,
                groups[dfa.transitions[representatives]],
                dfa.accepts[representatives],
            )
        num_groups = len(group_ids)
