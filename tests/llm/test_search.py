"""Compare exact nearest-neighbour search with a brute-force reference."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lagledger.llm.queries import nearest_embeddings
from lagledger.llm.search import (
    TILE_CANDIDATES,
    TILE_QUERIES,
    quantize,
    find_top_k_neighbours,
)
from tests.llm.corpora import assert_matches_sql_definition
from tests.support import executed_plan, sorted_tuples


def vectors(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id long, vector array<long>")
    return df.withColumns({"shard": lit("extra"), "score": lit("extra")})


def brute_force(queries: dict, candidates: dict, k: int) -> list[tuple]:
    result = []
    for query_id, query in sorted(queries.items()):
        costs = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
        ]
        top_k = sorted(entry for entry in costs if entry[1] != query_id)[:k]
        result += [
            (query_id, rank, vec_id, -cost)
            for rank, (cost, vec_id) in enumerate(top_k, 1)
        ]
    return result


@pytest.mark.parametrize("k", [3, 200])
def test_edge_case_rows_across_shards_match_brute_force(spark, spread_out, k):
    rng = random.Random(1)
    valid_vectors = {
        vec_id: [rng.randint(-2, 2) for _ in range(rng.choice([0, 2, 3, 3]))]
        for vec_id in range(-5, 80)
    }
    valid_vectors |= {vec_id: [2, 2, 2] for vec_id in range(100, 140)} | {
        150: [2**30 + 1, 3],
        151: [2**31 + 1, -(2**30), 1],
    }
    invalid_rows = [
        (None, [1]),
        (200, None),
        (201, [1, None]),
        (100, [2, 2, 2]),
        (101, [9, 9, 9]),
    ]
    df = vectors(spark, [*valid_vectors.items(), *invalid_rows])
    neighbours_df = find_top_k_neighbours(
        df, df, k, block_bytes=600, shard_bytes=200, lists_per_merge=2
    )
    assert sorted_tuples(neighbours_df) == brute_force(valid_vectors, valid_vectors, k)


def test_ties_are_broken_across_tiles(spark):
    matrix = np.random.default_rng(2).integers(-1, 2, (TILE_CANDIDATES + 500, 7))
    candidates = dict(enumerate(matrix.tolist()))
    queries = {vec_id: candidates[vec_id] for vec_id in range(TILE_QUERIES + 9)}
    neighbours_df = find_top_k_neighbours(
        vectors(spark, queries.items()), vectors(spark, candidates.items())
    )
    assert sorted_tuples(neighbours_df) == brute_force(queries, candidates, 10)


def test_candidates_are_not_shuffled_regardless_of_block_count(spark):
    df = vectors(spark, ((vec_id, [vec_id, 1]) for vec_id in range(50)))
    for block_bytes in (100, 10**6):
        input_plan = executed_plan(
            find_top_k_neighbours(df, df, block_bytes=block_bytes)
        ).partition("MapInArrow")[2]
        assert input_plan and not re.search("Exchange hash|Generate", input_plan)


def test_empty_input_or_only_self_match_returns_no_rows(spark):
    single_df = vectors(spark, [(1, [3])])
    empty_df = vectors(spark, [])
    assert [
        find_top_k_neighbours(*inputs).count()
        for inputs in [
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        ]
    ] == [0, 0, 0]
    assert sorted_tuples(
        find_top_k_neighbours(single_df, single_df, skip_own_id=False)
    ) == [(1, 1, 1, 9)]


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    rows = [[0.5, -0.0001], [], None, [None], [float("nan")], [1.0, float("-inf")]]
    df = spark.createDataFrame([(row,) for row in rows], "embedding array<float>")
    assert [row[0] for row in df.select(quantize(col("embedding"))).collect()] == [
        [512, -1],
        [],
        *[None] * 4,
    ]


def test_nearest_embeddings_matches_sql_definition(spark, data_dir):
    source_dir = data_dir / "sf0.1"
    assert_matches_sql_definition(
        nearest_embeddings(spark, source_dir),
        "nearest_embeddings",
        source_dir,
        "embeddings",
    )
