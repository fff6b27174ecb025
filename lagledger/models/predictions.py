"""Predict query and API call latency from features available at start time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expm1,
    greatest,
    hour,
    lit,
    log1p,
    regexp_replace,
    when,
    xxhash64,
)

from lagledger.defaults import FIRST_PREDICTED_DAY
from lagledger.functions.statements import is_paged
from lagledger.functions.times import day_start
from lagledger.functions.urls import api_route, extract_url_path
from lagledger.models.effects import EffectsModel, log_odds_shift, mean_shift, sigmoid
from lagledger.operators.filters import filter_saved_queries, filter_timed_calls
from lagledger.sinks.scratch import materialize
from lagledger.sources import Logs, Source

# Each model's factors, from coarse to fine, with their pseudo-counts: the row count at which shrinkage halves an effect.
RUN_TIME_FACTORS = {"purpose": 1.0, "query_id": 1.0, "run_by": 10.0}
SLOW_CALL_FACTORS = {"endpoint": 0.5, "url_pattern": 3.0, "record": 3.0, "hour": 10.0}


def predict_run_time(
    spark: SparkSession, source: Source, *, first_day: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Predict the duration of each saved-query statement from ``first_day`` on, training on earlier data.

    Log duration is modelled from the statement's purpose (a count, a first page or a full fetch), its saved
    query and its user.
    """
    sql = col("query_sql")
    purpose = (
        when(sql.rlike(r"(?i)^\s*select\s+count\b"), "count")
        .when(is_paged(sql), "page")
        .otherwise("fetch")
    )
    audit = filter_saved_queries(Logs(spark, source).query_audit).filter(
        col("time_to_finish") >= 0
    )
    runs = materialize(
        audit.select(
            "audit_id",
            "query_id",
            "run_by",
            purpose.alias("purpose"),
            col("time_to_finish").alias("actual_ms"),
            (col("time_of_exec") < day_start(first_day)).alias("known"),
        ).distinct()
    )
    model = EffectsModel.fit(
        runs.filter("known"), log1p("actual_ms"), RUN_TIME_FACTORS, mean_shift
    )
    predicted = greatest(expm1("score"), lit(0.0)).alias("predicted_ms")
    return model.score(runs.filter(~col("known"))).select(
        "audit_id", "actual_ms", predicted
    )


def predict_slow_api_calls(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = FIRST_PREDICTED_DAY,
    slow_ms: int = 1_000,
) -> DataFrame:
    """Predict the probability that each API call from ``first_day`` on is slow, training on earlier data.

    The odds are modelled from the endpoint, the URL with digits removed, the specific record requested, and the
    hour of the day.
    """
    url = col("url")
    method = col("method")
    start = col("call_start_time")
    calls = materialize(
        filter_timed_calls(Logs(spark, source).api_calls)
        .select(
            "call_id",
            xxhash64(method, api_route(url)).alias("endpoint"),
            xxhash64(method, regexp_replace(url, "[0-9]+", "")).alias("url_pattern"),
            xxhash64(method, extract_url_path(url)).alias("record"),
            hour(start).alias("hour"),
            (col("call_ms") >= slow_ms).alias("slow"),
            (start < day_start(first_day)).alias("known"),
        )
        .distinct()
    )
    model = EffectsModel.fit(
        calls.filter("known"),
        col("slow").cast("int"),
        SLOW_CALL_FACTORS,
        log_odds_shift,
    )
    scored = model.score(calls.filter(~col("known")))
    return scored.select("call_id", "slow", sigmoid(col("score")).alias("score"))
