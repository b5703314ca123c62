"""Utilities for ragged arrays stored as flat values and offsets, plus a 64-bit hash mixer."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to start offsets, with the total length as the final element."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def spans(offsets: np.ndarray, max_values: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges of at most ``max_values`` values; a longer row gets its own."""
    start, num_rows = 0, len(offsets) - 1
    while start < num_rows:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield start, stop
        start = stop


def count_by_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, their counts, and the row offsets."""
    sorted_values = values.copy()
    for start, stop in pairwise(offsets.tolist()):
        sorted_values[start:stop].sort()
    is_run_start = np.ones(len(sorted_values) + 1, bool)
    is_run_start[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_run_start[offsets] = True
    run_offsets = np.flatnonzero(is_run_start)
    return (
        sorted_values[run_offsets[:-1]],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, offsets),
    )


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row as a float64. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.float64
    )
    return sums


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_list_array(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list array into values and offsets. Null lists are treated as empty."""
    lengths = list_array.value_lengths().fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_binary_array(data, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap a buffer as an Arrow binary array split at ``offsets``, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text. Nulls become empty byte strings."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
