"""Suggest indexes from the filter and join columns of slow statements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_overlap,
    col,
    concat_ws,
    count,
    floor,
    greatest,
    inline_outer,
    lit,
    size,
    struct,
    transform,
    when,
)

from lagledger.functions.numbers import clamp_non_negative
from lagledger.functions.statements import (
    extract_predicate_columns,
    is_backup,
    normalize_statement,
)
from lagledger.operators.ranking import desc_with_tiebreakers, rank_all
from lagledger.sinks.scratch import materialize
from lagledger.sources import Logs, Source

PREDICATE_TYPES = ("equality", "range", "join")


def suggest_indexes(
    spark: SparkSession, source: Source, *, indexed: Sequence[str] = ("id",)
) -> DataFrame:
    """Rank the table columns that slow statements filter and join on, as candidates for new indexes.

    Each statement's time is split equally among its indexable columns, excluding lock waits, which an index
    cannot reduce. Columns are ranked by this time, ``attributed_us``. Comparing ``rows_examined`` with
    ``rows_sent`` shows how much scanning an index might avoid. The log doesn't record existing indexes, so
    ``indexed`` lists the columns to skip, as ``column`` or ``table.column``. Backups are excluded because they
    do full table scans by design. ``unattributed_us``, the same in every row, is the total time of statements
    with no candidate column, which none of the suggested indexes would reduce.
    """

    def is_unindexed(predicate: Column) -> Column:
        names = array(
            predicate.column_name,
            concat_ws(".", predicate.table_name, predicate.column_name),
        )
        return ~arrays_overlap(names, lit(list(indexed)).cast("array<string>"))

    execution_us = clamp_non_negative(
        col("query_time") - clamp_non_negative(col("lock_time"))
    )
    statement_stats = (
        Logs(spark, source)
        .slow_log.filter(~is_backup(col("sql_text")).eqNullSafe(True))
        .groupBy(normalize_statement(col("sql_text")).alias("outline"))
        .agg(
            count("*").alias("statements"),
            F.sum(execution_us).alias("work_us"),
            F.sum("rows_examined").alias("rows_examined"),
            F.sum("rows_sent").alias("rows_sent"),
        )
        .withColumn(
            "uses", F.filter(extract_predicate_columns(col("outline")), is_unindexed)
        )
        .withColumn(
            "columns",
            array_distinct(
                transform("uses", lambda predicate: predicate.dropFields("use"))
            ),
        )
    )

    def count_statements(predicate_type: str) -> Column:
        has_predicate = array_contains(
            "uses",
            struct("table_name", "column_name", lit(predicate_type).alias("use")),
        )
        return F.sum(when(has_predicate, col("statements")).otherwise(0)).alias(
            f"{predicate_type}_statements"
        )

    # Use inline_outer: with inline, the optimizer adds a filter that evaluates every regex a second time.
    totals = materialize(
        statement_stats.select("*", inline_outer("columns"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(floor(col("work_us") / greatest(size("columns"), lit(1)))).alias(
                "attributed_us"
            ),
            F.sum("statements").alias("statements"),
            *map(count_statements, PREDICATE_TYPES),
            F.sum("rows_examined").alias("rows_examined"),
            F.sum("rows_sent").alias("rows_sent"),
        )
    )
    is_attributed = col("table_name").isNotNull()
    unattributed_us = (
        totals.filter(~is_attributed).agg(F.sum("attributed_us")).first()[0] or 0
    )
    ranked = rank_all(
        totals.filter(is_attributed),
        desc_with_tiebreakers("attributed_us", "table_name", "column_name"),
    )
    return ranked.select(
        "rank",
        *totals.columns,
        lit(unattributed_us).cast("long").alias("unattributed_us"),
    )
