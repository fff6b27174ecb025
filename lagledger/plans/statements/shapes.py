"""Aggregate slow statements by query shape and by referenced table, excluding backups."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode

from lagledger.defaults import AS_OF
from lagledger.functions.statements import (
    extract_table_names,
    statement_shape,
    mask_string_literals,
)
from lagledger.functions.times import day_start
from lagledger.operators.filters import drop_backup_statements
from lagledger.sources import Logs, Source


def statement_shape_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate cost metrics for each group of slow statements that differ only in their literals."""
    return (
        statements_with_shape(Logs(spark, source))
        .groupBy("shape")
        .agg(
            count("*").alias("statements"),
            count_distinct("db").alias("db_count"),
            F.sum("query_time").alias("total_us"),
            F.max("query_time").alias("longest_us"),
            F.sum("lock_time").alias("lock_us"),
            F.sum("rows_sent").alias("rows_sent"),
            F.sum("rows_examined").alias("rows_examined"),
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
        )
    )


def new_statement_shapes(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the slow statement shapes first seen on the day before ``as_of``."""
    yesterday = as_of - timedelta(days=1)
    return (
        statements_with_shape(Logs(spark, source, last_day=yesterday))
        .groupBy("shape")
        .agg(
            F.min("start_time").alias("first_seen"),
            count("*").alias("statements"),
            F.max("query_time").alias("longest_us"),
        )
        .filter(col("first_seen") >= day_start(yesterday))
    )


def slow_time_by_table(spark: SparkSession, source: Source) -> DataFrame:
    """Sum slow statement time per application table, attributing the full duration to every referenced table."""
    tables = extract_table_names(mask_string_literals(col("sql_text")))
    return (
        drop_backup_statements(Logs(spark, source).slow_log)
        .select(explode(tables).alias("table_name"), "query_time")
        .groupBy("table_name")
        .agg(
            count("*").alias("statements"),
            F.sum("query_time").alias("total_us"),
            F.max("query_time").alias("longest_us"),
        )
    )


def statements_with_shape(logs: Logs) -> DataFrame:
    """Return the slow log with backups removed and a ``shape`` column added."""
    return drop_backup_statements(logs.slow_log).withColumn(
        "shape", statement_shape(col("sql_text"))
    )
