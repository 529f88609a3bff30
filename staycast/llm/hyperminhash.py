"""HyperMinHash sketches of shingle sets (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

The leading bits of a shingle's hash select a register. Each register stores its minimum hash in 16 bits,
encoded as a leading-zero count and the bits after the first set bit. An empty register is 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from staycast.llm.arrays import is_run_start, splitmix64_mix
from staycast.llm.words import NON_SPACE, TokenizedTexts

_INDEX_BITS = 8
_MANTISSA_BITS = 10
_DOUBLE_BITS = 53
NUM_REGISTERS = 1 << _INDEX_BITS

# Maximum probability that a pair exactly at the threshold shares no band. It is far lower for more similar pairs.
_MISS_PROBABILITY = 2e-6
# Estimates up to this many standard errors below the threshold are still verified.
_STANDARD_ERRORS = 5


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct word shingle hashes. A text shorter than ``shingle_size`` is one shingle."""
    words = TokenizedTexts(texts, NON_SPACE)
    hashes = words.window_hashes(shingle_size)
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_size + 1, 1), 0
    )
    sorted_hashes = (
        np.sort(hashes[start : start + count])
        for start, count in zip(words.bounds.tolist(), shingle_counts.tolist())
    )
    return [shingles[is_run_start(shingles)] for shingles in sorted_hashes]


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """Build one row of HyperMinHash registers for each shingle set."""
    hashes = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    register_indices = set_indices * NUM_REGISTERS + (
        hashes >> np.uint64(64 - _INDEX_BITS)
    ).astype(np.int64)
    is_min_hash = is_run_start(register_indices)
    remaining_bits = hashes[is_min_hash] << np.uint64(_INDEX_BITS) >> np.uint64(
        64 - _DOUBLE_BITS
    ) | np.uint64(1)
    fraction, exponent = np.frexp(remaining_bits.astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int64)
    registers = np.zeros(len(sets) * NUM_REGISTERS, np.uint16)
    registers[register_indices[is_min_hash]] = (
        _DOUBLE_BITS - exponent + 1
    ) << _MANTISSA_BITS | mantissa
    return registers.reshape(-1, NUM_REGISTERS)


def to_binary(registers: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in registers.astype("<u2")], pa.binary())


def from_binary(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), "<u2").reshape(
        -1, NUM_REGISTERS
    )


def choose_band_width(threshold: float) -> int:
    """Return the most registers per LSH band that keep the false negative rate within ``_MISS_PROBABILITY``."""
    valid_widths = (
        width
        for width in range(1, 33)
        if (1 - threshold**width) ** (NUM_REGISTERS // width) <= _MISS_PROBABILITY
    )
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Compute one row of LSH bucket keys per sketch. The sketched sets must be non-empty."""
    num_bands = NUM_REGISTERS // band_width
    bands = _densify(registers)[:, : num_bands * band_width].reshape(
        -1, num_bands, band_width
    )
    keys = splitmix64_mix(np.arange(1, num_bands + 1, dtype=np.uint64))
    for column in range(band_width):
        keys = splitmix64_mix(keys + bands[:, :, column])
    return keys.view(np.int64)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty register from the first non-empty one in a fixed random probe order (Shrivastava, 2017).

    Without densification, short texts would all collide on their empty bands.
    """
    probe_order = (
        splitmix64_mix(np.arange(1, NUM_REGISTERS**2 + 1, dtype=np.uint64))
        .reshape(NUM_REGISTERS, -1)
        .argsort(1)
    )
    densified = registers.copy()
    rows, columns = np.nonzero(registers == 0)
    for source_columns in probe_order.T:
        fill_values = densified[rows, columns] = registers[
            rows, source_columns[columns]
        ]
        rows = rows[fill_values == 0]
        columns = columns[fill_values == 0]
    return densified


def expected_collisions(size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets of the given sizes."""
    rate_a = size_a / NUM_REGISTERS
    rate_b = size_b / NUM_REGISTERS
    interval_bounds = 0.5 ** np.arange(33)
    interval_probs = np.diff(np.exp(-np.outer(rate_a + rate_b, interval_bounds)))
    bin_widths = interval_bounds[1:] / (1 << _MANTISSA_BITS)
    return (
        NUM_REGISTERS
        * rate_a
        * rate_b
        / (rate_a + rate_b)
        * (interval_probs * bin_widths).sum(1)
    )


def estimate_jaccard(
    a: np.ndarray,
    b: np.ndarray,
    size_a: np.ndarray,
    size_b: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return the collision-corrected Jaccard estimate for each sketch pair, or -1 if it is clearly below the threshold."""
    num_occupied = np.count_nonzero(a | b, axis=1)
    num_matches = num_occupied - np.count_nonzero(a != b, axis=1)
    # One register of slack covers sets too small for the normal approximation.
    min_matches = (
        num_occupied
        * (
            threshold
            - _STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / NUM_REGISTERS)
        )
        - 1
    )
    passes_size_filter = np.minimum(size_a, size_b) >= np.floor(
        threshold * np.maximum(size_a, size_b)
    )
    candidates = np.flatnonzero(passes_size_filter & (num_matches >= min_matches))
    corrected_matches = np.maximum(
        num_matches[candidates]
        - expected_collisions(size_a[candidates], size_b[candidates]),
        0,
    )
    estimates = np.full(len(a), -1.0)
    estimates[candidates] = np.where(
        corrected_matches >= min_matches[candidates],
        corrected_matches / num_occupied[candidates],
        -1,
    )
    return estimates
