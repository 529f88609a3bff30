"""NumPy helpers for ragged arrays, stored as variable-length segments of one flat array."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def run_start_indices(*columns: np.ndarray) -> np.ndarray:
    """For each row, return the start index of its run of consecutive equal rows."""
    return np.maximum.accumulate(np.arange(len(columns[0])) * is_run_start(*columns))


def batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices, each with a total size that exceeds ``target_size`` by at most one element."""
    batch_starts = np.flatnonzero(
        is_run_start(counts_to_offsets(sizes)[:-1] // target_size)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*batch_starts.tolist(), len(sizes)])
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def to_struct_array(**columns: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def to_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group values by row index into an Arrow array of ``num_rows`` lists. ``row_indices`` must be ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )
