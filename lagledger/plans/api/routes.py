"""API route analysis: URL normalization, endpoint latency, and user transitions between endpoints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct

from lagledger.functions.times import MINUTE, to_micros
from lagledger.functions.urls import api_route, normalize_url
from lagledger.operators.copies import deduplicate_rows
from lagledger.operators.filters import call_duration_millis
from lagledger.operators.lookups import lookup
from lagledger.operators.ordered import OrderedRows, running_max
from lagledger.operators.percentiles import exact_percentiles
from lagledger.sinks.scratch import materialize
from lagledger.sources import Logs, Source


def normalize_urls(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize each call's URL to scheme, authority and path, the format the digest uses for its server URL."""
    calls = deduplicate_rows(
        Logs(spark, source).api_calls.select("call_id", "url"), "call_id"
    )
    return calls.select("call_id", normalize_url(col("url")).alias("normalized_url"))


def api_route_latency(spark: SparkSession, source: Source) -> DataFrame:
    """Compute call volume and exact latency percentiles per method and route."""
    endpoint = struct("method", api_route(col("url")).alias("route")).alias("endpoint")
    histogram = materialize(
        Logs(spark, source)
        .api_calls.groupBy(endpoint, call_duration_millis().alias("call_ms"))
        .agg(
            count("*").alias("count"),
            count_if(col("call_end_time").isNull()).alias("unfinished"),
        )
    )
    volume = histogram.groupBy("endpoint").agg(
        F.sum("count").alias("calls"), F.sum("unfinished").alias("unfinished")
    )
    latency = exact_percentiles(
        histogram.dropna(subset="call_ms"), ["endpoint"], "call_ms", [50, 95]
    )
    return volume.join(latency, "endpoint", "left").select(
        "endpoint.*",
        "calls",
        "unfinished",
        *(col(name).alias(f"{name}_ms") for name in ("mean", "p50", "p95", "max")),
    )


def route_transitions(
    spark: SparkSession, source: Source, *, max_gap_minutes: int = 30
) -> DataFrame:
    """Count route transitions between each user's consecutive calls, with their share of the source route's total."""
    calls = (
        Logs(spark, source)
        .api_calls.dropna(subset=["user_id", "url", "call_start_time"])
        .select(
            "user_id",
            "call_id",
            to_micros(col("call_start_time")).alias("at"),
            api_route(col("url")).alias("route"),
        )
        .distinct()
    )
    ordered = OrderedRows.of(calls, ["user_id"], ["at", "call_id"])
    with_previous = ordered.before(
        previous=running_max(struct("at", "call_id", "route"))
    ).rows
    transitions = materialize(
        with_previous.filter(col("at") - col("previous.at") <= max_gap_minutes * MINUTE)
        .groupBy(
            col("previous.route").alias("from_route"), col("route").alias("to_route")
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("user_id").alias("user_count"),
        )
    )
    outgoing_totals = transitions.groupBy("from_route").agg(
        F.sum("transitions").alias("departures")
    )
    with_totals = lookup(transitions, outgoing_totals, ["from_route"])
    return with_totals.select(
        *transitions.columns, (col("transitions") / col("departures")).alias("share")
    )
