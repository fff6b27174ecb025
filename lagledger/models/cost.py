"""Estimate the cost of reading rows in each database."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, try_divide, var_pop, when

from lagledger.functions.times import SECOND
from lagledger.operators.filters import drop_backup_statements
from lagledger.sources import Logs, Source


def fit_statement_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a least-squares regression of statement seconds, excluding lock waits, on rows examined for each database.

    The fit is null if the number of rows examined is constant, and ``r_squared`` is null if the duration is constant.
    """
    statements = drop_backup_statements(Logs(spark, source).slow_log)
    million_rows = col("rows_examined") / 1_000_000
    seconds = (col("query_time") - col("lock_time")) / SECOND

    def variance_or_null(value: Column) -> Column:
        return when(F.min(value) < F.max(value), var_pop(value))

    covariance = covar_pop(million_rows, seconds)
    slope = try_divide(covariance, variance_or_null(million_rows))
    return (
        statements.dropna(subset=["query_time", "lock_time", "rows_examined"])
        .groupBy("db")
        .agg(
            count("*").alias("statements"),
            slope.alias("seconds_per_million_rows"),
            (avg(seconds) - slope * avg(million_rows)).alias("base_seconds"),
            (slope * try_divide(covariance, variance_or_null(seconds))).alias(
                "r_squared"
            ),
        )
    )
