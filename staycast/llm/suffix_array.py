"""A suffix array over one shard's token IDs."""

from __future__ import annotations

import numpy as np

from staycast.llm.arrays import run_start_indices


class SuffixArray:
    """The suffixes of a token sequence, sorted by at least their first ``depth`` tokens.

    Tokens must be non-negative, and the last token must be a unique sentinel.
    """

    def __init__(self, tokens: np.ndarray, depth: int):
        self.tokens = tokens
        self.suffixes = _sort_suffixes(tokens, depth)

    def find(
        self, pattern: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of suffixes starting with each slice of ``pattern``, using one binary search per token."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.suffixes))
        active, depth = np.arange(len(starts)), 0
        while len(
            active := active[(low[active] < high[active]) & (depth < lengths[active])]
        ):
            targets = pattern[starts[active] + depth]
            low[active] = self._bisect(low[active], high[active], depth, targets)
            high[active] = self._bisect(low[active], high[active], depth, targets + 1)
            depth += 1
        return low, high

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Return the index of the first suffix in each range whose token at ``depth`` is at least the target."""
        active = np.arange(len(low))
        while len(active := active[low[active] < high[active]]):
            middle = (low[active] + high[active]) // 2
            is_below = self.tokens[self.suffixes[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low


def _sort_suffixes(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied (Larsson and Sadakane, 2007)."""
    bits_per_token = max(int(tokens.max()).bit_length(), 1)
    prefix_length = min(63 // bits_per_token, depth)
    keys = tokens.copy()
    for offset in range(1, prefix_length):
        keys <<= bits_per_token
        keys[:-offset] |= tokens[offset:]
    suffixes = np.arange(len(tokens))
    slots = np.arange(len(tokens))
    ranks = np.empty(len(tokens), np.int64)
    while True:
        order = np.argsort(keys)
        sorted_suffixes = suffixes[slots] = suffixes[slots][order]
        run_starts = run_start_indices(keys[order])
        ranks[sorted_suffixes] = slots[run_starts]
        is_tied = np.bincount(run_starts)[run_starts] > 1
        if prefix_length >= depth or not is_tied.any():
            return suffixes
        slots = slots[is_tied]
        sorted_suffixes = sorted_suffixes[is_tied]
        keys = (
            ranks[sorted_suffixes] * len(tokens)
            + ranks[sorted_suffixes + prefix_length]
        )
        prefix_length *= 2
