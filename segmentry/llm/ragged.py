"""Utilities for ragged arrays: variable-length sequences (runs) stored as a flat NumPy array plus run lengths."""

from __future__ import annotations

from itertools import pairwise

import numpy as np


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run."""
    return np.cumsum(lengths) - lengths


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)``."""
    return np.arange(lengths.sum()) + np.repeat(starts - run_starts(lengths), lengths)


def reduce_runs(
    ufunc: np.ufunc, values: np.ndarray, lengths: np.ndarray, empty: float = 0
) -> np.ndarray:
    """Reduce each run with a ufunc such as ``np.add``, using ``empty`` as the result for empty runs."""
    result = np.full((len(lengths), *values.shape[1:]), empty, values.dtype)
    non_empty = lengths > 0
    result[non_empty] = ufunc.reduceat(values, run_starts(lengths)[non_empty])
    return result


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split a sequence into slices that each total less than ``target_size``, excluding their last item."""
    starts, _ = find_equal_runs(run_starts(sizes) // target_size)
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed
