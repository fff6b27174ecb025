"""Helpers for integer hashing and for ragged arrays, stored as flat values plus row offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The shifts and multipliers of the SplitMix64 finalizer.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    for shift, multiplier in _MIX_STEPS:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to zero."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]),
        np.int64 if values.dtype == bool else values.dtype,
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def rows_of(values: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Iterate over the rows as array views."""
    return (values[start:end] for start, end in pairwise(offsets.tolist()))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
