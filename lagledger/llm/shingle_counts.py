"""Shingle document frequencies, estimated with a sparse sketch that scales with the corpus.

Each shingle is counted in a *cell*, identified by the leading bits of its hash. Cells are partitioned into stripes of
2 ** 32, each aggregated by one task, and the number of stripes grows with the corpus. This keeps the collision rate at
about one shingle in a thousand, and collisions can only overestimate a frequency. The full sketch is never loaded in
one place: each region fetches counts only for its own cells, and only for those that occur more than once.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lagledger.llm.arrays import lengths_to_offsets, rows_of
from lagledger.llm.batches import Batches, map_batches, runs
from lagledger.llm.regions import RegionPartitioner
from lagledger.llm.shared_parts import SharedPartitions
from lagledger.llm.shingles import build_shingle_sets
from lagledger.llm.words import as_list

# Maximum stored corpus size covered by one stripe. A distinct shingle takes a few bytes after compression.
BYTES_PER_STRIPE = 8 * 1024 * 1024
CELLS_PER_BATCH = 2_000_000

_LEVELS_PER_DOUBLING = 7
_CELLS_SCHEMA = "part long, stripe long, cells binary"


def quantize_counts(counts: np.ndarray | int) -> np.ndarray:
    """Quantize counts to log-scale frequency levels that fit in a byte. Only a count of 1 maps to level 0."""
    return (
        np.ceil(_LEVELS_PER_DOUBLING * np.log2(counts)).clip(max=255).astype(np.uint8)
    )


class RegionCounts(NamedTuple):
    """Frequency levels of a region's repeated cells, sorted by cell and ending in a sentinel no shingle matches."""

    cells: np.ndarray
    levels: np.ndarray
    shift: int

    def levels_of(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the frequency levels of shingles from this region. Level 0 means no other document has the shingle."""
        indices = np.searchsorted(self.cells[:-1], cells := hashes >> self.shift)
        return self.levels[indices] * (self.cells[indices] == cells)


class ShingleCounts:
    """A stored sketch built from texts with a ``place`` column. Instances are lightweight handles to send to tasks."""

    def __init__(
        self, texts: DataFrame, partitioner: RegionPartitioner, shingle_words: int
    ):
        self._shift = shift = (
            32 - (partitioner.n_bytes // BYTES_PER_STRIPE).bit_length()
        )

        def count_cells(batches: Batches) -> Batches:
            for region, chunks in groupby(partitioner.steps(batches), itemgetter(0)):
                for cells in _coalesce_arrays(
                    build_shingle_sets(chunk["text"], shingle_words).hashes >> shift
                    for _, chunk in chunks
                ):
                    yield _group_by_stripe(
                        region, *np.unique(cells, return_counts=True)
                    )

        partial_counts = map_batches(
            texts.select("place", "text"),
            count_cells,
            f"{_CELLS_SCHEMA}, counts binary",
        )
        repeated_cells = partial_counts.groupBy("stripe").applyInArrow(
            _filter_repeated_cells, f"{_CELLS_SCHEMA}, levels binary"
        )
        self._by_region = SharedPartitions(repeated_cells.repartition("part"))

    def fetch(self, region: int) -> RegionCounts:
        cells, levels = [], []
        if table := self._by_region.fetch(region):
            for stripe, cell_bytes, level_bytes in zip(
                *map(as_list, table.combine_chunks().to_batches()[0].columns)
            ):
                cells.append(np.frombuffer(cell_bytes, "<u4") + np.uint64(stripe << 32))
                levels.append(np.frombuffer(level_bytes, np.uint8))
        cells = np.concatenate([*cells, ~np.zeros(1, np.uint64)])
        levels = np.concatenate([*levels, np.zeros(1, "u1")])
        order = np.argsort(cells, kind="stable")
        return RegionCounts(cells[order], levels[order], self._shift)


def _coalesce_arrays(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = []
    for array in filter(len, arrays):
        buffer.append(array)
        if sum(map(len, buffer)) >= CELLS_PER_BATCH:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _group_by_stripe(
    region: int, cells: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Group sorted cells into one row per stripe, storing counts in the narrowest integer type that fits."""
    counts = counts.astype(np.min_scalar_type(counts.max()))
    rows = [
        (
            region,
            int(cells[start]) >> 32,
            cells[start:end].astype("<u4").tobytes(),
            counts[start:end].tobytes(),
        )
        for start, end in runs(cells >> 32)
    ]
    return pa.record_batch(
        list(map(list, zip(*rows))), ["part", "stripe", "cells", "counts"]
    )


def _filter_repeated_cells(stripe: pa.Table) -> pa.Table:
    """Filter each row of a stripe to the cells whose total count exceeds 1, and add their frequency levels."""
    cells_by_row = [
        np.frombuffer(cell_bytes, "<u4") for cell_bytes in stripe["cells"].to_pylist()
    ]
    cells_with_counts = zip(cells_by_row, stripe["counts"].to_pylist())
    counts = [
        np.frombuffer(count_bytes, f"u{len(count_bytes) // len(cells)}")
        for cells, count_bytes in cells_with_counts
    ]
    inverse = np.unique(np.concatenate(cells_by_row), return_inverse=True)[1]
    levels = quantize_counts(np.bincount(inverse, np.concatenate(counts)))[inverse]
    levels_by_row = list(
        rows_of(levels, lengths_to_offsets(list(map(len, cells_by_row))))
    )
    result = stripe.select(["part", "stripe"])
    result = result.append_column(
        "cells",
        [
            [
                cells[row_levels > 0].tobytes()
                for cells, row_levels in zip(cells_by_row, levels_by_row)
            ]
        ],
    )
    result = result.append_column(
        "levels",
        [[row_levels[row_levels > 0].tobytes() for row_levels in levels_by_row]],
    )
    return result.filter([bool(row_levels.any()) for row_levels in levels_by_row])
