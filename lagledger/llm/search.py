"""Exact top-k search by inner product.

Queries are hash-partitioned into bounded-size blocks in the shared folder. Candidates stay in their input partitions:
each task loads a shard of them and fetches the query blocks one at a time. Scores are computed by tiled matrix
multiplication, keeping only each query's top k per tile. Only these top-k lists are shuffled, then merged by tree
aggregation. Vectors are never broadcast or replicated through a shuffle, so the number of queries is unbounded.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from lagledger.functions.numbers import divide_truncated
from lagledger.llm.batches import Batches, map_batches
from lagledger.llm.shared_parts import SharedPartitions
from lagledger.operators.sieve import Sieve

BLOCK_BYTES = 8 * 1024 * 1024
SHARD_BYTES = 48 * 1024 * 1024
TILE_QUERIES, TILE_CANDIDATES = 256, 4096
LISTS_PER_MERGE = 32

_MISSING_SCORE = np.iinfo(np.int64).min


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Multiply each component by ``scale`` and floor it. A null vector or a null or non-finite component gives null."""
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def find_top_k_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    skip_own_id: bool = True,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
    lists_per_merge: int = LISTS_PER_MERGE,
) -> DataFrame:
    """Return the ``k`` candidates with the highest inner product for each query, or all of them if there are fewer.

    Both inputs have a ``vec_id`` and an integer array ``vector`` (see :func:`quantize`); other columns are ignored.
    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties are broken by ascending ``vec_id``.

    Rows with a null id, a null vector or a null component are dropped. Shorter vectors are treated as zero-padded.
    For duplicate ids, only the lexicographically smallest vector is used. Scores are exact, and the job fails if one
    overflows a 64-bit integer. If either input is empty, the result is empty.
    """
    if min(k, block_bytes, shard_bytes) < 1 or lists_per_merge < 2:
        raise ValueError(
            "k, block_bytes and shard_bytes must be positive, and lists_per_merge at least 2"
        )
    queries = _filter_valid_vectors(queries)
    n_blocks = (
        8 * (queries.agg(F.sum(size("vector") + 1)).first()[0] or 0) // block_bytes + 1
    )
    blocks = SharedPartitions(
        queries.withColumn("part", pmod(xxhash64("vec_id"), lit(n_blocks))).repartition(
            "part"
        )
    )

    def search_partition(batches: Batches) -> Batches:
        for shard in _build_candidate_shards(batches, shard_bytes):
            for query_ids, query_vectors in map(
                _to_matrix, filter(None, map(blocks.fetch, range(n_blocks)))
            ):
                ids, scores = _search_shard(
                    query_ids, query_vectors, *shard, k, skip_own_id
                )
                has_score = scores != _MISSING_SCORE
                # Negate the scores so that sorting the structs in ascending order gives the final ranking.
                entries = pa.StructArray.from_arrays(
                    [-scores[has_score], ids[has_score]], ["cost", "vec_id"]
                )
                top_k = pa.ListArray.from_arrays(
                    np.append(0, has_score.sum(axis=1).cumsum()), entries
                )
                yield pa.record_batch({"query_id": query_ids, "best": top_k})

    top_k_lists = map_batches(
        _deduplicate_by_id(candidates),
        search_partition,
        "query_id long, best array<struct<cost: long, vec_id: long>>",
    )
    top_k_lists = top_k_lists.withColumn("branch", spark_partition_id())
    (max_branch,) = (
        candidates.select(spark_partition_id().alias("branch"))
        .agg(F.max("branch"))
        .first()
    )
    merged_top_k = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias(
        "best"
    )
    while max_branch := (max_branch or 0) // lists_per_merge:
        top_k_lists = top_k_lists.groupBy(
            "query_id", divide_truncated(col("branch"), lists_per_merge).alias("branch")
        ).agg(merged_top_k)
    entries = (
        top_k_lists.groupBy("query_id")
        .agg(merged_top_k)
        .select("query_id", posexplode("best").alias("place", "entry"))
    )
    rank = col("place") + 1
    score = -col("entry.cost")
    return entries.select(
        "query_id", rank.alias("rank"), "entry.vec_id", score.alias("score")
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vectors = rows.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return vectors.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _deduplicate_by_id(candidates: DataFrame) -> DataFrame:
    """Keep the smallest valid vector per id. Only vectors with potentially duplicated ids are shuffled."""
    id_counts = candidates.groupBy(col("vec_id").cast("long").alias("vec_id")).count()
    duplicate_filter = Sieve(id_counts.filter(col("count") > 1), "vec_id")
    valid_vectors = _filter_valid_vectors(candidates)
    deduplicated = (
        duplicate_filter.passing(valid_vectors, "vec_id")
        .groupBy("vec_id")
        .agg(F.min("vector"))
    )
    return duplicate_filter.stopped(valid_vectors, "vec_id").union(deduplicated)


def _build_candidate_shards(
    batches: Batches, shard_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a task's candidates as matrices, using the narrowest integer type that fits to minimize the shard count."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        max_abs = np.abs(pc.list_flatten(batch["vector"]).to_numpy(), dtype=float).max(
            initial=0
        )
        int_type = (
            pa.int16()
            if max_abs < 2**15
            else pa.int32() if max_abs < 2**31 else pa.int64()
        )
        vectors = batch["vector"].cast(pa.large_list(int_type))
        buffer.append(
            pa.table({"vec_id": np.array(batch["vec_id"]), "vector": vectors})
        )
        if (buffered_bytes := buffered_bytes + buffer[-1].nbytes) >= shard_bytes:
            yield _to_matrix(pa.concat_tables(buffer, promote_options="permissive"))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _to_matrix(pa.concat_tables(buffer, promote_options="permissive"))


def _to_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ids and a zero-padded matrix with one vector per row."""
    ids = rows["vec_id"].to_numpy()
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    components = pc.list_flatten(rows["vector"]).to_numpy()
    vectors = np.zeros((len(ids), lengths.max(initial=0)), components.dtype)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = components
    unique_ids, first_indices = np.unique(ids, return_index=True)
    if len(unique_ids) < len(ids):
        order = np.lexsort([*vectors.T[::-1], ids])
        first_indices = order[np.searchsorted(ids[order], unique_ids)]
    return unique_ids, vectors[first_indices]


def _search_shard(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    skip_own_id: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and scores of each query's top-k candidates in a shard, ordered by id."""
    top_ids, top_scores = np.empty((2, len(query_ids), min(k, len(ids))), np.int64)
    for query_start in range(0, len(query_ids) if len(ids) else 0, TILE_QUERIES):
        rows = slice(query_start, query_start + TILE_QUERIES)
        tile_results = []
        for candidate_start in range(0, len(ids), TILE_CANDIDATES):
            columns = slice(candidate_start, candidate_start + TILE_CANDIDATES)
            scores = _inner_products(queries[rows], vectors[columns])
            if skip_own_id:
                scores[query_ids[rows, None] == ids[columns]] = _MISSING_SCORE
            tile_results.append(
                _select_top_k(np.broadcast_to(ids[columns], scores.shape), scores, k)
            )
        top_ids[rows], top_scores[rows] = _select_top_k(
            *map(np.hstack, zip(*tile_results)), k
        )
    return top_ids, top_scores


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products using the fastest dtype that avoids rounding and overflow."""
    dim = min(queries.shape[1], vectors.shape[1])
    left, right = queries[:, :dim], vectors[:, :dim].T
    upper_bound = (
        dim
        * np.abs(left, dtype=float).max(initial=0)
        * np.abs(right, dtype=float).max(initial=0)
    )
    dtype = (
        float if upper_bound < 2**52 else np.int64 if upper_bound < 2**62 else object
    )
    return (left.astype(dtype) @ right.astype(dtype)).astype(np.int64)


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top-k ids and scores, unsorted. Ids ascend within a row, so ties favour the earlier column."""
    if scores.shape[1] <= k:
        return ids, scores
    threshold = np.partition(scores, -k, axis=1)[:, -k, None]
    selected = scores >= threshold
    tied_rows = np.flatnonzero(selected.sum(axis=1) > k)
    above = scores[tied_rows] > threshold[tied_rows]
    tied = scores[tied_rows] == threshold[tied_rows]
    selected[tied_rows] = above | (
        tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
    )
    return ids[selected].reshape(-1, k), scores[selected].reshape(-1, k)
