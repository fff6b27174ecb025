"""Deduplicate rows, collapse exact duplicates into counts, and expand those counts back into rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
)

from lagledger.operators.sieve import Sieve

COPIES_PER_BUNDLE = 100_000


def count_duplicates(rows: DataFrame) -> DataFrame:
    """Return each distinct row with its count as ``copies``. Partial aggregation before the shuffle avoids skew."""
    return rows.groupBy(rows.columns).agg(count("*").alias("copies"))


def deduplicate_rows(rows: DataFrame, id_column: str) -> DataFrame:
    """Drop exact duplicates, shuffling full rows only if their id may repeat. Costs an extra scan of ``rows``."""
    duplicate_filter = Sieve.of_repeats(rows, id_column)
    return duplicate_filter.stopped(rows, id_column).union(
        duplicate_filter.passing(rows, id_column).distinct()
    )


def expand_copies(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and drop that column.

    Rows with very high counts are first split into chunks and repartitioned across tasks. Other rows are not
    shuffled. ``rows`` is scanned twice.
    """
    copies = col("copies")
    chunks_df = (
        rows.filter(copies > COPIES_PER_BUNDLE)
        .withColumn(
            "_offset", explode(sequence(lit(0), copies - 1, lit(COPIES_PER_BUNDLE)))
        )
        .repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        .withColumn("copies", least(copies - col("_offset"), lit(COPIES_PER_BUNDLE)))
        .drop("_offset")
    )
    return (
        rows.filter(copies <= COPIES_PER_BUNDLE)
        .unionByName(chunks_df)
        .withColumn("_copy", explode(array_repeat(lit(0), copies.cast("int"))))
        .drop("_copy", "copies")
    )
