"""Exact deduplication with separate handling of hot keys, using only DataFrame and SQL functions.

A Misra-Gries sketch finds candidate heavy hitters among the digests. Their groups are counted exactly, and the record
to keep from each is broadcast, so their rows are resolved map-side. Only the remaining digests, none of which is
frequent, are shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    lower,
    replace,
    sha2,
    spark_partition_id,
    struct,
    unhex,
)

from lagledger.sinks.scratch import materialize

WHITESPACE = " \t\n\v\f\r"
SKETCH_COUNTERS = 10_000
# Per-task sketches are first merged into this many buckets, so no single task has to read all of them.
SKETCH_MERGE_BUCKETS = 128


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text``. Null becomes an empty string."""
    return reduce(
        lambda acc, char: replace(acc, lit(char)), WHITESPACE, coalesce(text, lit(""))
    )


def mark_exact_duplicates(
    documents: DataFrame, counters: int = SKETCH_COUNTERS
) -> DataFrame:
    """Group documents by text, ignoring ASCII whitespace, and mark the document to keep in each group.

    The document with the most code points in its original text is kept. Ties are broken by smallest id, nulls last.
    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, the digest
    of the text with whitespace removed. Null, empty and blank texts form one group. Duplicate rows each count towards
    ``group_size``, and ``kept`` is true for every row with the kept id. Empty input returns no rows.

    ``counters`` sets the sketch size, and thus the maximum number of broadcast rows. It doesn't affect the result.
    """
    digests = materialize(_hash_documents(documents))
    hot_groups = _aggregate_hot_digests(digests, counters)
    hot_df = digests.join(hot_groups, "digest")
    cold_df = digests.join(hot_groups, "digest", "left_anti").withColumns(
        {
            name: agg.over(Window.partitionBy("digest"))
            for name, agg in _dedup_aggregations().items()
        }
    )
    return hot_df.unionByName(cold_df).select(
        "doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        col("doc_id").eqNullSafe(col("winner.doc_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, counters: int = SKETCH_COUNTERS
) -> DataFrame:
    """Return the row that :func:`mark_exact_duplicates` selects in each group, with all its columns.

    Exactly one row per group is kept, even if that row is duplicated; ties on length and id are broken by smallest
    text. For hot digests, rows that rank below the kept one are filtered map-side, so their texts are never shuffled.
    Empty input returns no rows.
    """
    hot_groups = _aggregate_hot_digests(
        materialize(_hash_documents(documents)), counters
    )
    rows = _hash_documents(documents, struct("*").alias("row")).join(
        hot_groups, "digest", "left"
    )
    candidates = rows.filter(
        col("winner").isNull() | (col("winner") == _dedup_sort_key())
    )
    # Spark also applies this rank filter per task before the shuffle, so fewer duplicates of a kept row are shuffled.
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(_dedup_sort_key(), "row.text")
    )
    return (
        candidates.withColumn("place", row_number)
        .filter(col("place") == 1)
        .select("row.*")
    )


def find_frequent_digests(
    digests: DataFrame, counters: int = SKETCH_COUNTERS
) -> DataFrame:
    """Return up to ``counters`` candidate heavy hitters from the binary ``digest`` column.

    The result includes every value whose share of the rows exceeds 6 / ``counters``.

    Spark's ``approx_top_k`` state is a mergeable Misra-Gries sketch: a fixed-size table of counters. When it fills up,
    all counters are decremented by their median, and those no longer positive are evicted. Each task builds its own
    sketch, so only sketches are shuffled.
    """
    bucket_sketches = digests.groupBy(
        (spark_partition_id() % SKETCH_MERGE_BUCKETS).alias("lane")
    ).agg(
        call_function("approx_top_k_accumulate", F.hex("digest"), lit(counters)).alias(
            "summary"
        )
    )
    # Group by a constant so that empty input returns no rows; a global aggregate would return an untyped sketch.
    merged_sketch = bucket_sketches.groupBy(col("lane") >= 0).agg(
        call_function("approx_top_k_combine", col("summary"), lit(counters)).alias(
            "summary"
        )
    )
    top_k = call_function("approx_top_k_estimate", col("summary"), lit(counters))
    return merged_sketch.select(inline(top_k)).select(unhex("item").alias("digest"))


def _hash_documents(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    n_chars = coalesce(length("text"), lit(0))
    digest = unhex(sha2(remove_whitespace(col("text")), 256))
    return documents.select(
        "doc_id", n_chars.alias("n_chars"), digest.alias("digest"), *extra_columns
    )


def _dedup_sort_key() -> Column:
    """Return the sort key within a duplicate group. The row with the smallest key is kept."""
    return struct(-col("n_chars"), col("doc_id").isNull(), "doc_id")


def _dedup_aggregations() -> dict[str, Column]:
    return {"winner": F.min(_dedup_sort_key()), "group_size": count("*")}


def _aggregate_hot_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Compute the exact ``winner`` and ``group_size`` of each hot ``digest``, returning at most ``counters`` rows."""
    candidates = digests.join(
        broadcast(find_frequent_digests(digests, counters)), "digest", "left_semi"
    )
    groups = candidates.groupBy("digest").agg(
        *(agg.alias(name) for name, agg in _dedup_aggregations().items())
    )
    # The sketch depends on merge order. Materialize the result so that every consumer sees the same hot digests.
    return broadcast(materialize(groups.filter(col("group_size") > 1)))
