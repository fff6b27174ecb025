"""Find frequently executed SQL statements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    shiftright,
    xxhash64,
)

from lagledger.functions.numbers import clamp_non_negative
from lagledger.functions.statements import statement_shape
from lagledger.sinks.scratch import checkpoint
from lagledger.sources import Logs, Source

COUNTER_BITS = 16


def approx_frequent_sql(
    spark: SparkSession, source: Source, *, min_share: float = 0.002
) -> DataFrame:
    """Return the exact SQL texts that each exceed ``min_share`` of the audit log, as candidates for caching.

    Grouping by text would shuffle nearly the whole log, so a first pass counts rows in 65,536 hash buckets.
    A frequent text always falls in a bucket that is at least as frequent, and there are fewer than
    ``1 / min_share`` such buckets. The second pass counts only the texts in those buckets, so there are no
    false negatives and the counts are exact.
    """
    texts = Logs(spark, source).query_audit.filter(col("query_sql") != "")
    texts = texts.select(
        "query_sql",
        shiftright(xxhash64("query_sql"), 64 - COUNTER_BITS).alias("bucket"),
    )
    bucket_counts = checkpoint(texts.groupBy("bucket").count())
    total_rows = col("total_rows")
    frequent_buckets = bucket_counts.withColumn(
        "total_rows", bucket_counts.agg(F.sum("count")).scalar()
    )
    frequent_buckets = frequent_buckets.filter(
        col("count") > total_rows * min_share
    ).drop("count")
    return (
        texts.join(broadcast(frequent_buckets), "bucket")
        .groupBy("query_sql")
        .agg(count("*").alias("estimated_rows"), F.max(total_rows).alias("total_rows"))
        .filter(col("estimated_rows") > total_rows * min_share)
    )


def recurring_ad_hoc_queries(
    spark: SparkSession, source: Source, *, min_days: int = 3
) -> DataFrame:
    """Return ad hoc query shapes that ran on at least ``min_days`` distinct days, as candidates for saving.

    Saving them would include them in saved query tuning and reporting.
    """
    ad_hoc = Logs(spark, source).query_audit.filter(
        col("query_id").isNull() & (col("query_sql") != "")
    )
    day = col("time_of_exec").cast("date")
    return (
        ad_hoc.filter(day.isNotNull())
        .groupBy(statement_shape(col("query_sql")).alias("shape"))
        .agg(
            count_distinct(day).alias("days"),
            count_distinct("run_by").alias("user_count"),
            count("*").alias("log_rows"),
            F.sum(clamp_non_negative(col("time_to_finish"))).alias("total_ms"),
            F.max("time_of_exec").alias("last_run"),
        )
        .filter(col("days") >= min_days)
    )
