"""Cross-document line deduplication using a sharded minimal perfect hash.

Lines are identified by a 128-bit hash of their key and counted across the corpus. Hashes that reach the document
frequency threshold are partitioned into shards. In each shard, a minimal perfect hash indexes three arrays: the
fingerprint, the document count, and the id of the document that keeps the line. Lookups run map-side, so line text is
never shuffled or joined.

Sharding by hash alone would make every task load every shard. Instead, each *region* (a row range of an input file)
has its own shards, containing only the hashes that occur in it. Shards are stored in the shared directory, and each
task fetches only the few it needs, regardless of corpus size.
"""

import io
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from lagledger.functions.numbers import divide_truncated
from lagledger.llm.arrays import lengths_to_offsets, offsets_to_row_indices, row_sums
from lagledger.llm.batches import (
    Batches,
    map_batches,
    sanitize_text,
    quoted,
    runs,
    steps,
)
from lagledger.llm.perfect_hash import PerfectHash
from lagledger.llm.regions import ensure_parquet_backed, get_row_location
from lagledger.llm.shared_parts import SharedPartitions
from lagledger.llm.words import as_list
from lagledger.sinks.scratch import materialize

KEYS_PER_SHARD = 250_000
# Maximum number of shards cached per task, at about 18 bytes per key.
CACHED_SHARDS = 16
ROWS_PER_REGION = 100_000
# Maximum number of region ids; beyond this, regions share ids. This bounds the region list collected for each line.
MOST_REGIONS = 1 << 16

_NULL_ID_SENTINEL = np.iinfo(np.int64).min


def drop_repeated_lines(
    documents: DataFrame,
    *,
    min_chars: int = 20,
    min_documents: int = 3,
    keys_per_shard: int = KEYS_PER_SHARD,
) -> DataFrame:
    """Remove each frequently repeated line from all but one document.

    Texts are split on line feeds. A line's key is the line trimmed of ASCII whitespace, with A-Z lowercased. If a key
    has at least ``min_chars`` code points and occurs in at least ``min_documents`` documents, its lines are removed
    from all of them except the one with the largest ``doc_id``.

    Returns every row with ``text`` set to its remaining lines, ``n_lines`` (the original count) and ``n_dropped``.
    Other columns pass through. A null or empty text counts as one empty line. Every row counts as a document, including
    duplicates; rows that share the largest id all keep the line, and null ids sort lowest. Empty input returns no rows.
    The input is scanned twice, so it is materialized first unless read directly from Parquet.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    extra_columns = documents.drop("doc_id", "text", "n_lines", "n_dropped").columns
    texts = _assign_regions(documents, extra_columns)
    index = build_line_index(texts, min_chars, min_documents, keys_per_shard)

    def filter_lines(batches: Batches) -> Batches:
        fetch_shard = lru_cache(CACHED_SHARDS)(index.fetch)
        for chunk in steps(batches):
            lines = Lines(chunk["text"], min_chars)
            doc_ids, regions = (
                chunk[name].to_numpy()[lines.rows] for name in ("doc_id", "region")
            )
            shard_ids = (
                regions * index.shards_per_region
                + lines.hashes[:, 0] % index.shards_per_region
            )
            shard_order = np.argsort(shard_ids)
            drop_mask = np.zeros(len(shard_ids), bool)
            for start, end in runs(shard_ids[shard_order]):
                indices = shard_order[start:end]
                if shard := fetch_shard(int(shard_ids[indices[0]])):
                    drop_mask[indices] = shard.dooms(
                        lines.hashes[indices], doc_ids[indices], min_documents
                    )
            yield pa.record_batch({"row": chunk["row"], **lines.without(drop_mask)})

    schema = f"{texts.select('row').schema.toNullable().toDDL()}, text string, n_lines long, n_dropped long"
    passthrough = (col("row")[name].alias(name) for name in extra_columns)
    return map_batches(texts, filter_lines, schema).select(
        "row.doc_id", "text", "n_lines", "n_dropped", *passthrough
    )


class Lines:
    """A batch of texts split into lines.

    ``keyed`` holds the indices of lines long enough to deduplicate, ``hashes`` their key hashes, and ``rows`` the
    indices of their source texts.
    """

    def __init__(self, texts: pa.Array, min_chars: int):
        line_lists = pc.split_pattern(texts, "\n")
        self._lines = line_lists.flatten()
        self._offsets = line_lists.offsets.to_numpy().astype(np.int64)
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(self._lines))
        self.keyed = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        self.rows = offsets_to_row_indices(self._offsets)[self.keyed]
        digests = map(xxh3_128_digest, as_list(keys.take(self.keyed).cast(pa.binary())))
        self.hashes = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)

    def without(self, drop_mask: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
        """Return the output columns after removing the ``keyed`` lines selected by ``drop_mask``."""
        keep_mask = np.ones(len(self._lines), bool)
        keep_mask[self.keyed[drop_mask]] = False
        n_lines = np.diff(self._offsets)
        n_kept = row_sums(keep_mask, self._offsets)
        kept_lines = pa.ListArray.from_arrays(
            lengths_to_offsets(n_kept), self._lines.filter(keep_mask)
        )
        return {
            "text": pc.binary_join(kept_lines, "\n"),
            "n_lines": n_lines,
            "n_dropped": n_lines - n_kept,
        }


class Shard(NamedTuple):
    """One shard of the line index. The first half of a hash selects the shard; the second is its fingerprint."""

    perfect_hash: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @classmethod
    def build(
        cls, hashes: np.ndarray, counts: np.ndarray, keep_ids: np.ndarray
    ) -> "Shard":
        perfect_hash = PerfectHash.build(hashes.view(np.uint64))
        order = np.argsort(perfect_hash.slots(hashes.view(np.uint64)))
        counts = counts.astype(np.min_scalar_type(counts.max()))
        return cls(perfect_hash, hashes[order, 1], counts[order], keep_ids[order])

    @classmethod
    def from_bytes(cls, data: bytes) -> "Shard":
        bits, level_sizes, *arrays = np.load(io.BytesIO(data)).values()
        return cls(PerfectHash(bits, level_sizes), *arrays)

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(
            buffer, self.perfect_hash.bits, self.perfect_hash.level_sizes, *self[1:]
        )
        return buffer.getvalue()

    def dooms(
        self, hashes: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a boolean mask of the lines to remove from their documents."""
        slots = self.perfect_hash.slots(hashes.view(np.uint64))
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == hashes[:, 1])
        return (
            is_indexed
            & (self.counts[slots] >= min_documents)
            & (self.keepers[slots] != doc_ids)
        )


class LineIndex(NamedTuple):
    """A persisted line index. Shards are numbered consecutively: first those of region 0, then region 1, and so on."""

    shards: SharedPartitions
    shards_per_region: int

    def fetch(self, shard_id: int) -> Shard | None:
        """Load a shard, or return ``None`` if it has no keys."""
        partition = self.shards.fetch(shard_id)
        return partition and Shard.from_bytes(partition["arrays"][0].as_py())


def build_line_index(
    texts: DataFrame, min_chars: int, min_documents: int, keys_per_shard: int
) -> LineIndex:
    """Index the line keys found in at least ``min_documents`` documents, in each ``region`` where they occur."""

    def hash_lines(batches: Batches) -> Batches:
        for chunk in steps(batches):
            lines = Lines(chunk["text"], min_chars)
            hashes = pa.table(
                {
                    "row": lines.rows,
                    "high": lines.hashes[:, 0],
                    "low": lines.hashes[:, 1],
                }
            )
            for distinct in (
                hashes.group_by(hashes.column_names, use_threads=False)
                .aggregate([])
                .to_batches()
            ):
                source_rows = chunk.drop_columns("text").take(distinct["row"])
                yield source_rows.append_column("high", distinct["high"]).append_column(
                    "low", distinct["low"]
                )

    def build_shard(keys: pa.Table) -> pa.Table:
        high, low, counts, keep_ids = (
            keys[name].to_numpy() for name in ("high", "low", "count", "keeper")
        )
        shard_bytes = Shard.build(
            np.column_stack([high, low]), counts, keep_ids
        ).to_bytes()
        return pa.table({"part": keys["part"][:1], "arrays": [shard_bytes]})

    lines = map_batches(
        texts.drop("row"), hash_lines, "doc_id long, region long, high long, low long"
    )
    counts = lines.groupBy("high", "low").agg(
        count("*").alias("count"),
        F.max("doc_id").alias("keeper"),
        collect_set("region").alias("region"),
    )
    repeated = materialize(
        counts.filter(col("count") >= min_documents).withColumn(
            "region", explode("region")
        )
    )
    (max_region_keys,) = (
        repeated.groupBy("region")
        .agg(count("*").alias("n_keys"))
        .agg(F.max("n_keys"))
        .first()
    )
    n_shards = (max_region_keys or 0) // keys_per_shard + 1
    by_shard = repeated.withColumn(
        "part", col("region") * n_shards + pmod("high", lit(n_shards))
    ).groupBy("part")
    return LineIndex(
        SharedPartitions(
            by_shard.applyInArrow(build_shard, "part long, arrays binary")
        ),
        n_shards,
    )


def _assign_regions(documents: DataFrame, extra_columns: list[str]) -> DataFrame:
    """Return each ``text`` with its ``region``, a non-null ``doc_id`` and a ``row`` struct of passthrough columns."""
    stored = ensure_parquet_backed(documents)
    location = get_row_location(stored)
    doc_id = col("doc_id").cast("long").alias("doc_id")
    region_hash = xxhash64(
        location["file"], divide_truncated(location["index"], ROWS_PER_REGION)
    )
    return stored.select(
        struct(doc_id, *map(quoted, extra_columns)).alias("row"),
        coalesce(doc_id, lit(_NULL_ID_SENTINEL)).alias("doc_id"),
        pmod(region_hash, lit(MOST_REGIONS)).alias("region"),
        sanitize_text(col("text")).alias("text"),
    )
