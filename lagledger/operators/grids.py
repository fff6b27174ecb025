"""Date ranges and date spines, for results that must include periods with no activity."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit


def days_between(first_day: date, last_day: date) -> list[date]:
    """Return the dates from ``first_day`` to ``last_day``, inclusive."""
    if last_day < first_day:
        raise ValueError(f"the last day, {last_day}, is before the first, {first_day}")
    return [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]


def build_date_spine(
    spark: SparkSession, first_day: date, last_day: date, column: str
) -> DataFrame:
    """Build a DataFrame with one row per date from ``first_day`` to ``last_day``, inclusive."""
    offsets_df = spark.range(0, len(days_between(first_day, last_day)), numPartitions=1)
    return offsets_df.select(
        date_add(lit(first_day), col("id").cast("int")).alias(column)
    )


def split_into_consecutive_runs(
    days: Iterable[date], max_length: int
) -> list[list[date]]:
    """Sort dates and split them into runs of at most ``max_length`` consecutive days."""
    runs: list[list[date]] = []
    for day in sorted(days):
        if (
            runs
            and len(runs[-1]) < max_length
            and day - runs[-1][-1] == timedelta(days=1)
        ):
            runs[-1].append(day)
        else:
            runs.append([day])
    return runs
