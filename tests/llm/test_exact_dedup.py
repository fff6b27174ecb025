"""Tests for exact deduplication with both frequent and infrequent digests."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit, when

from lagledger.llm.exact_dedup import (
    drop_exact_duplicates,
    find_frequent_digests,
    mark_exact_duplicates,
)
from lagledger.llm.queries import exact_duplicates
from tests.llm.corpora import assert_matches_sql_definition, documents
from tests.support import executed_plan, sorted_tuples


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (1, "ab"),
        (3, "a b"),
        (2, "a\vb"),
        (None, "a\tb"),
        (4, "a\xa0b"),
        (5, None),
        (6, " "),
        (7, "x"),
        (7, "x"),
    ]
    marked_df = mark_exact_duplicates(documents(spark, rows))
    assert sorted_tuples(marked_df.drop("text_sha256")) == [
        (1, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
        (4, 4, 1, True),
        (5, 6, 2, False),
        (6, 6, 2, True),
        (7, 7, 2, True),
        (7, 7, 2, True),
        (None, 2, 4, False),
    ]
    assert (
        marked_df.filter("doc_id = 3").first().text_sha256 == sha256(b"ab").hexdigest()
    )


@pytest.mark.parametrize("counters", [8, 64, 10_000])
def test_skew_handling_does_not_change_results(spark, spread_out, counters):
    texts = [
        (
            "hot " * 5000
            if n % 3 == 0
            else f"warm {n % 7}" if n % 3 == 1 else f"cold {n // 6}"
        )
        for n in range(900)
    ]
    marked_df = mark_exact_duplicates(documents(spark, enumerate(texts)), counters)
    assert sorted_tuples(marked_df.select("doc_id", "keep_id", "group_size")) == [
        (doc_id, texts.index(text), texts.count(text))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("counters", [8, 10_000])
def test_dedup_keeps_one_complete_row_per_group(spark, spread_out, counters):
    rows = [(doc_id, "hot" + " " * (doc_id % 3)) for doc_id in range(100, 400)]
    rows += [
        (1, "ab"),
        (2, "a b"),
        (2, "a\tb"),
        (None, "a\vb"),
        (5, None),
        (6, ""),
        (None, "y"),
        *[(7, "x")] * 50,
    ]
    df = documents(spark, rows).withColumns(
        dict.fromkeys(("row", "place", "winner", "n_chars", "a.b"), lit(1))
    )
    deduped_df = drop_exact_duplicates(df, counters)
    assert deduped_df.dtypes == df.dtypes
    assert [row[:2] for row in sorted_tuples(deduped_df)] == [
        (2, "a\tb"),
        (5, None),
        (7, "x"),
        (101, "hot  "),
        (None, "y"),
    ]
    assert "row_number(), 1, Partial" in executed_plan(deduped_df)


def test_heavy_hitter_sketch_is_bounded_and_contains_frequent_digests(spark):
    value = (
        when(col("id") % 3 == 0, -1).when(col("id") % 5 == 0, -2).otherwise(col("id"))
    )
    digests_df = spark.range(50_000, numPartitions=9).select(
        value.cast("string").cast("binary").alias("digest")
    )
    frequent_digests = {
        row.digest for row in find_frequent_digests(digests_df, 64).collect()
    }
    assert {b"-1", b"-2"} <= frequent_digests and len(frequent_digests) <= 64


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).count() == 0
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_job_matches_sql_definition_without_python_udfs(spark, data_dir):
    marked_df = exact_duplicates(spark, data_dir / "sf0.01")
    assert_matches_sql_definition(marked_df, "exact_duplicates", data_dir / "sf0.01")
    plan = executed_plan(marked_df)
    assert "BroadcastHashJoin" in plan and "Python" not in plan and "Arrow" not in plan
