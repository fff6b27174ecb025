"""Regions: contiguous row ranges of a Parquet file that are stable across scans.

Per-document results from one pass can be partitioned by region (see :mod:`lagledger.llm.shared_parts`). In a later
pass, the task reading those documents fetches the results, joining them to the texts without a shuffle or broadcast.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright, struct, xxhash64

from lagledger.llm.arrays import lengths_to_offsets
from lagledger.llm.batches import Batches, runs, steps
from lagledger.llm.shared_parts import SharedPartitions
from lagledger.sinks.scratch import materialize

REGION_BYTES = 16 * 1024 * 1024

# A row id holds the region id in its high bits and the row's index within the region in this many low bits.
_ROW_INDEX_BITS = 24


def ensure_parquet_backed(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged if read directly from Parquet files, otherwise a materialized copy."""
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    is_parquet_scan = (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )
    return rows if is_parquet_scan else materialize(rows)


def get_row_location(stored: DataFrame) -> Column:
    """Return each Parquet row's location as a struct of ``file`` (path hash) and ``index`` (row index in the file)."""
    metadata = stored.metadataColumn("_metadata")
    return struct(
        xxhash64(metadata["file_path"]).alias("file"),
        metadata["row_index"].alias("index"),
    )


def write_by_region(rows: DataFrame, row_id_col: str) -> SharedPartitions:
    """Deduplicate rows and write them partitioned by the region encoded in ``row_id_col``."""
    return SharedPartitions(
        rows.withColumn("part", shiftright(row_id_col, _ROW_INDEX_BITS))
        .distinct()
        .repartition("part")
    )


class RegionPartitioner:
    """Splits a Parquet table into regions of about ``REGION_BYTES`` and assigns row ids. Uses 24 bytes per file."""

    def __init__(self, stored: DataFrame):
        locations = stored.select(
            get_row_location(stored).alias("place"),
            stored.metadataColumn("_metadata")["file_size"],
        )
        file_stats = (
            locations.toDF("place", "size")
            .groupBy("place.file")
            .agg(F.max("place.index") + 1, F.max("size"))
        )
        self._files, n_rows, sizes = (
            column.to_numpy() for column in file_stats.toArrow().sort_by("file").columns
        )
        self._rows_per_region = -(
            -n_rows
            // np.maximum(sizes // REGION_BYTES + 1, (n_rows >> _ROW_INDEX_BITS) + 1)
        )
        self._first_regions = lengths_to_offsets(-(-n_rows // self._rows_per_region))
        self.n_bytes = int(sizes.sum())

    def numbered(
        self, locations: pa.StructArray
    ) -> Iterator[tuple[int, slice, np.ndarray]]:
        """Yield the region id, input slice and row ids for each run of consecutive locations in the same region."""
        file_indices = np.searchsorted(self._files, locations.field("file").to_numpy())
        local_regions, row_indices = np.divmod(
            locations.field("index").to_numpy(), self._rows_per_region[file_indices]
        )
        regions = self._first_regions[file_indices] + local_regions
        for start, end in runs(regions):
            yield int(regions[start]), slice(start, end), regions[
                start
            ] << _ROW_INDEX_BITS | row_indices[start:end]

    def steps(self, batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
        """Split batches with ``place`` and ``text`` columns into bounded, single-region chunks, adding a ``row`` id."""
        for chunk in steps(batches):
            for region, region_slice, row_ids in self.numbered(chunk["place"]):
                yield region, chunk[region_slice].append_column(
                    "row", pa.array(row_ids)
                )
