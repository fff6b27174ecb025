"""Split a column into equi-depth ranges (roughly equal row counts) using only histogram counts."""

from collections.abc import Callable, Sequence
from datetime import datetime
from math import ceil
from typing import NamedTuple

Value = int | datetime

BINS_PER_RANGE = 16
# Each pass narrows a bin by at least a factor of 8, so this many passes cover the full 64-bit range.
MAX_PASSES = 22


class HistogramBin(NamedTuple):
    """The minimum, maximum and row count of a contiguous range of values."""

    low: Value
    high: Value
    n_rows: int


# Re-bins the rows of the given bins using sorted edges. Lower edges are inclusive, and empty bins are omitted.
Histogram = Callable[[Sequence[HistogramBin], Sequence[Value]], list[HistogramBin]]


def equi_depth_boundaries(
    root_bin: HistogramBin, histogram: Histogram, n_ranges: int, n_nulls: int = 0
) -> list[Value]:
    """Return the lower bound of every range except the first. Nulls belong to the first range.

    No range exceeds 1.5 times the mean row count, unless a single frequent value makes that unavoidable.
    """
    n_rows = root_bin.n_rows + n_nulls
    lower_bounds = {n_nulls * n_ranges // (2 * n_rows): root_bin.low} if n_nulls else {}
    cumulative_rows = n_nulls
    for bin_ in _refine_bins(root_bin, histogram, n_rows / n_ranges):
        lower_bounds.setdefault(
            (2 * cumulative_rows + bin_.n_rows) * n_ranges // (2 * n_rows), bin_.low
        )
        cumulative_rows += bin_.n_rows
    return list(lower_bounds.values())[1:]


def _refine_bins(
    root_bin: HistogramBin, histogram: Histogram, rows_per_range: float
) -> list[HistogramBin]:
    """Return sorted bins that each hold at most half of ``rows_per_range`` rows, or a single distinct value.

    Each pass splits oversized bins into equal-width sub-bins. A bin's bounds shrink to its actual minimum and
    maximum, so a gap or an outlier costs one extra pass regardless of its magnitude.
    """
    bins = [root_bin]
    for _ in range(MAX_PASSES):
        if not (
            oversized := [
                bin_
                for bin_ in bins
                if bin_.n_rows > rows_per_range / 2 and bin_.low < bin_.high
            ]
        ):
            break
        edges = set()
        for low, high, n_rows in oversized:
            n_sub_bins = ceil(n_rows / rows_per_range * BINS_PER_RANGE)
            edges.update(
                low + (high - low) * i // n_sub_bins for i in range(n_sub_bins + 1)
            )
        bins = sorted(
            [
                *(bin_ for bin_ in bins if bin_ not in oversized),
                *histogram(oversized, sorted(edges)),
            ]
        )
    return bins
