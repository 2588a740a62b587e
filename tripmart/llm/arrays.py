"""Hashing and grouping of numpy arrays inside a task."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def window_hashes(hashes: np.ndarray, width: int, input_width: int = 1) -> np.ndarray:
    """Hash each sliding window of ``width`` items, given the hashes of windows of ``input_width`` items."""
    for step in _doubling_steps(input_width, width):
        hashes = _combine_hashes(hashes[:-step], hashes[step:])
    return hashes


def hashes_at(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` items at each index in ``starts``, given per-item hashes."""
    return reduce(_combine_hashes, (hashes[starts + offset] for offset in range(width)))


def sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    for step in _doubling_steps(1, width):
        values = np.minimum(values[:-step], values[step:])
    return values


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def factorize_keys(*keys: np.ndarray) -> np.ndarray:
    """Encode each row's composite integer key as a dense, zero-based group ID."""
    stacked = np.column_stack([key.astype(np.uint64, copy=False) for key in keys])
    composite_keys = pa.Array.from_buffers(
        pa.binary(8 * len(keys)), len(stacked), [None, pa.py_buffer(stacked)]
    )
    return composite_keys.dictionary_encode().indices.to_numpy().astype(np.int64)


def group_minimum(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each row, the minimum integer value in its group."""
    minimums = np.full(len(values), np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(minimums, group_ids, np.ascontiguousarray(values))
    return minimums[group_ids]


def group_maximum(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each row, the maximum integer value in its group."""
    return ~group_minimum(group_ids, ~values)


def _combine_hashes(front: np.ndarray, back: np.ndarray) -> np.ndarray:
    combined = front * GOLDEN_RATIO_64
    combined ^= combined >> 32
    combined += back
    return combined


def _doubling_steps(width: int, target_width: int) -> list[int]:
    steps = []
    while width < target_width:
        steps.append(min(width, target_width - width))
        width += steps[-1]
    return steps
