"""Detect days on which a user's activity is anomalously high."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    median,
    sqrt,
    std,
    struct,
    try_divide,
    when,
)

from lagledger.functions.numbers import clamp_non_negative, divide_truncated
from lagledger.operators.lookups import select_user_names
from lagledger.plans.users.activity import user_events
from lagledger.sinks.scratch import materialize
from lagledger.sources import Logs, Source

# Lower bound on a measure's log-scale spread, so that a low-variance user isn't flagged for a small increase.
MIN_SPREAD = 0.3
# The number of days at which a user's own spread and the average spread across users get equal weight.
SHRINKAGE_PRIOR_DAYS = 10
# Converts a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
_MAD_TO_SIGMA = 1.4826


def unusual_user_days(
    spark: SparkSession, source: Source, *, min_score: float = 3.5, min_days: int = 5
) -> DataFrame:
    """Return the days on which a user's activity is far above their baseline, e.g. because of a runaway script.

    For each measure, a user's baseline is the median over days with non-zero activity, and their spread is the
    scaled median absolute deviation, both on a log scale. Both are robust to the outlier days themselves. The
    fewer active days, the more the spread is shrunk toward the average across users. Users with fewer than
    ``min_days`` active days are compared with all users instead.

    ``score`` is a robust z-score, discounted when few events make up the day's total: sampling noise is added to
    the spread, and a single event scores zero. A burst from a low-activity user is therefore flagged, but a single
    long statement is not. Each flagged day reports its highest-scoring ``measure``.
    """
    user_days = materialize(
        _with_user_baseline(_compute_daily_levels(Logs(spark, source)))
    )
    has_enough_history = col("own_days") >= min_days
    global_stats = user_days.groupBy("measure").agg(
        avg("level").alias("all_normal"),
        std("level").alias("all_spread"),
        avg(when(has_enough_history, col("own_spread"))).alias("average_spread"),
    )
    baseline = when(has_enough_history, col("own_normal")).otherwise(col("all_normal"))
    weight = col("own_days") / (col("own_days") + SHRINKAGE_PRIOR_DAYS)
    shrunk_spread = weight * col("own_spread") + (1 - weight) * col("average_spread")
    spread = when(has_enough_history, shrunk_spread).otherwise(col("all_spread"))
    events = col("events")
    excess = (col("level") - baseline) * (1 - 1 / events)
    scored_measure = struct(
        F.round(
            excess / sqrt(greatest(spread, lit(MIN_SPREAD)) ** 2 + 1 / events), 2
        ).alias("score"),
        "measure",
        "observed",
        F.round(exp(baseline), 1).alias("usual"),
        when(has_enough_history, "own days")
        .otherwise("all accounts")
        .alias("compared_with"),
    )
    # The global statistics are safe to broadcast, with only one row per measure.
    return (
        user_days.join(broadcast(global_stats), "measure")
        .groupBy("log_date", "user_id", "name")
        .agg(F.max(scored_measure).alias("finding"))
        .select("log_date", "user_id", "name", "finding.*")
        .filter(col("score") >= min_score)
    )


def _compute_daily_levels(logs: Logs) -> DataFrame:
    """Return one row per known user, day and measure with a positive value; ``level`` is the log of that value.

    ``events`` is the effective sample size behind the value: 1 if a single statement accounts for all the time.
    """
    is_call = col("is_call")
    millis = clamp_non_negative(col("time_to_finish"))
    predicates = {
        "audit_rows": ~is_call,
        "calls": is_call,
        "unfinished_calls": is_call & col("call_end_time").isNull(),
    }
    measures = {
        name: (count_if(predicate), count_if(predicate))
        for name, predicate in predicates.items()
    }
    measures["query_seconds"] = divide_truncated(
        F.sum(millis) + 999, 1_000
    ), try_divide(F.sum(millis) ** 2, F.sum(millis**2))
    measure_schema = "struct<observed: bigint, events: double>"
    return (
        user_events(logs)
        .groupBy(col("time").cast("date").alias("log_date"), "user_id")
        .agg(
            *(
                struct(*aggregates).cast(measure_schema).alias(name)
                for name, aggregates in measures.items()
            )
        )
        .join(select_user_names(logs.users), "user_id")
        .unpivot(["log_date", "user_id", "name"], list(measures), "measure", "amount")
        .select("log_date", "user_id", "name", "measure", "amount.*")
        .filter(col("observed") > 0)
        .withColumn("level", log("observed"))
    )


def _with_user_baseline(user_days: DataFrame) -> DataFrame:
    """Add the median, day count and spread per user and measure. Window partitions hold at most one row per day."""
    user_window = Window.partitionBy("user_id", "measure")
    deviation = F.abs(col("level") - col("own_normal"))
    return user_days.withColumns(
        {
            "own_normal": median("level").over(user_window),
            "own_days": count("*").over(user_window),
        }
    ).withColumn("own_spread", _MAD_TO_SIGMA * median(deviation).over(user_window))
