"""System load by hour of the week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, hour, lit, weekday

from lagledger.functions.numbers import clamp_non_negative, divide_truncated
from lagledger.sources import LOGS, Logs, Source

# Maps each log to its row count column in the output.
ROW_COUNT_COLUMNS = {
    "query_audit": "audit_rows",
    "api_calls": "calls",
    "slow_log": "slow_statements",
}


def weekly_load_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate load across all three logs for each of the week's 168 hours, to help choose maintenance windows.

    ``day_of_week`` ranges from 1 (Monday) to 7 (Sunday).
    """
    logs = Logs(spark, source)
    combined_df = spark.range(0, 7 * 24, numPartitions=1).toDF("hour_of_week")
    for log in LOGS:
        start_time = col(log.time_column)
        log_df = logs.read(log).withColumns(
            {
                "hour_of_week": weekday(start_time) * 24 + hour(start_time),
                "log": lit(log.name),
            }
        )
        combined_df = combined_df.unionByName(log_df, allowMissingColumns=True)
    hourly_load = (
        combined_df.dropna(subset="hour_of_week")
        .groupBy("hour_of_week")
        .agg(
            *(
                count_if(col("log") == log_name).alias(column)
                for log_name, column in ROW_COUNT_COLUMNS.items()
            ),
            F.sum(clamp_non_negative(col("query_time"))).alias("slow_us"),
        )
    )
    hour_of_week = col("hour_of_week")
    return hourly_load.select(
        (divide_truncated(hour_of_week, 24) + 1).cast("int").alias("day_of_week"),
        (hour_of_week % 24).cast("int").alias("log_hour"),
        *hourly_load.columns[1:],
    )
