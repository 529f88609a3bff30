"""Vectorized, bounded Levenshtein distance for batches of string pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from staycast.llm.arrays import counts_to_offsets, batch_slices
from staycast.llm.words import SLICE_BYTES

# The band of 2 * max_distance + 1 diagonals must fit in a machine word.
MAX_EDIT_DISTANCE = 30

_STRIDE = 32
_MARGIN = 2 * MAX_EDIT_DISTANCE + _STRIDE
_HISTOGRAM_BINS = 32


class EncodedStrings:
    """Strings encoded as code points for pairwise comparison by index."""

    def __init__(self, texts: pa.Array):
        self._lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self._starts = counts_to_offsets(self._lengths)[:-1] + _MARGIN
        self._points = np.zeros(self._lengths.sum() + 2 * _MARGIN, np.uint32)
        self._histograms = np.empty((len(texts), _HISTOGRAM_BINS), np.int32)
        for batch in batch_slices(self._lengths, SLICE_BYTES):
            code_points = np.frombuffer(
                "".join(texts[batch].to_pylist()).encode("utf-32-le"), np.uint32
            )
            self._points[self._starts[batch.start] :][: len(code_points)] = code_points
            bin_offsets = np.arange(batch.stop - batch.start) * _HISTOGRAM_BINS
            bins = (
                np.repeat(bin_offsets, self._lengths[batch])
                + code_points % _HISTOGRAM_BINS
            )
            self._histograms[batch].flat = np.bincount(
                bins, minlength=len(bin_offsets) * _HISTOGRAM_BINS
            )

    def distances(
        self, left: np.ndarray, right: np.ndarray, max_distance: int
    ) -> np.ndarray:
        """Return the edit distance of each pair, capped at ``max_distance + 1``."""
        result = np.full(len(left), max_distance + 1)
        candidates = np.flatnonzero(
            np.abs(self._lengths[left] - self._lengths[right]) <= max_distance
        )
        # An edit changes at most two character counts, each by one.
        candidates = candidates[
            np.abs(
                self._histograms[left[candidates]] - self._histograms[right[candidates]]
            ).sum(1)
            <= 2 * max_distance
        ]
        a = self._starts[left[candidates]]
        b = self._starts[right[candidates]]
        m = self._lengths[left[candidates]]
        n = self._lengths[right[candidates]]
        prefix_len = _common_prefix_length(self._points, a, b, np.minimum(m, n))
        buffer_size = len(self._points)
        suffix_len = _common_prefix_length(
            self._points[::-1],
            buffer_size - a - m,
            buffer_size - b - n,
            np.minimum(m, n) - prefix_len,
        )
        result[candidates] = _banded_edit_distance(
            self._points,
            a + prefix_len,
            m - prefix_len - suffix_len,
            b + prefix_len,
            n - prefix_len - suffix_len,
            max_distance,
        )
        return result


def _common_prefix_length(
    code_points: np.ndarray, a: np.ndarray, b: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return the common prefix length at each pair of offsets ``a`` and ``b``, capped at ``max_lengths``."""
    windows = sliding_window_view(code_points, _STRIDE)
    lengths = np.zeros(len(a), np.int64)
    active = np.arange(len(a))
    while len(active):
        mismatches = (
            windows[a[active] + lengths[active]] != windows[b[active] + lengths[active]]
        )
        has_mismatch = mismatches.any(1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(1), _STRIDE)
        active = active[~has_mismatch & (lengths[active] < max_lengths[active])]
    return np.minimum(lengths, max_lengths)


def _banded_edit_distance(
    code_points: np.ndarray,
    a: np.ndarray,
    m: np.ndarray,
    b: np.ndarray,
    n: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Compute the banded edit distance between ``m`` characters at offset ``a`` and ``n`` characters at offset ``b``.

    Uses Hyyrö's diagonal variant (2003) of Myers' bit-vector algorithm. Bit vectors hold the positive and negative vertical
    deltas within the band of one DP matrix column. The score tracks the diagonal ending in the last cell and never decreases.
    """
    band_mask = (1 << 2 * max_distance + 1) - 1
    windows = sliding_window_view(code_points, 2 * max_distance + 1)
    bit_weights = 1 << np.arange(2 * max_distance + 1)
    scores = np.abs(m - n)
    last_diagonal = max_distance + m - n
    active, column = np.arange(len(a)), 0
    vertical_neg = np.full(len(a), (1 << max_distance) - 1)
    vertical_pos = band_mask ^ vertical_neg
    while (is_active := (column < n[active]) & (scores[active] <= max_distance)).any():
        active = active[is_active]
        vertical_pos = vertical_pos[is_active]
        vertical_neg = vertical_neg[is_active]
        match_mask = (
            windows[a[active] + column - max_distance]
            == code_points[b[active] + column, None]
        ) @ bit_weights
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        ) & band_mask
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_neg = (diagonal_zero >> 1) & horizontal_pos
        vertical_pos = (
            horizontal_neg | ~((diagonal_zero >> 1) | horizontal_pos)
        ) & band_mask
        scores[active] += 1 - (diagonal_zero >> last_diagonal[active] & 1)
        column += 1
    return scores
