"""Estimate the database time that a query result cache would have saved."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    map_from_arrays,
    stack,
    when,
)

from lagledger.functions.text import fingerprint
from lagledger.functions.times import SECOND
from lagledger.operators.graphs import mark_paths
from lagledger.operators.ordered import OrderedRows, running_max, running_min
from lagledger.operators.sieve import Sieve
from lagledger.plans.saved_queries.runs import span_columns
from lagledger.sinks.scratch import materialize
from lagledger.sources import Logs, Source


def result_cache_savings(
    spark: SparkSession,
    source: Source,
    *,
    lifetimes: Sequence[int] = (60, 600, 3600, 86400),
) -> DataFrame:
    """Simulate a result cache and return the database time saved per saved query and TTL (``lifetimes``, in seconds).

    The cache is keyed by statement text and shared by all users. The first statement with a given text is a miss, and
    its result expires one TTL after it ends. Statements that start before the expiry are hits, and the next one is
    another miss. Ad hoc queries are reported under a null ``query_id``.

    A text that occurs only once is a miss for every TTL. For the other statements, a single ordered pass shared by
    all TTLs resolves the outcomes that do not depend on a chain of earlier misses. Each unresolved statement is
    linked to the first one that starts at or after its expiry. The remaining misses form the path from each text's
    first unresolved statement, which is computed without scanning all rows of a hot key in a single task.
    """
    if min(lifetimes, default=0) <= 0:
        raise ValueError("give one or more positive lifetimes")
    audit = Logs(spark, source).query_audit.dropna(subset="time_of_exec")
    valid_rows = audit.filter((col("query_sql") != "") & (col("time_to_finish") >= 0))
    text_hash = fingerprint(col("query_sql")).alias("text")
    statements = materialize(
        valid_rows.select(
            "audit_id", "query_id", "time_to_finish", text_hash, *span_columns()
        ).distinct()
    )
    lifetimes = sorted(set(lifetimes))

    repeat_filter = Sieve.of_repeats(statements, "text")
    singletons = repeat_filter.stopped(statements, "text").withColumn(
        "is_miss", lit(True)
    )
    repeated = _with_known_cache_outcomes(
        repeat_filter.passing(statements, "text"), lifetimes
    )
    chained_misses = _find_cache_misses(
        repeated.filter(isnull("is_miss")).drop("is_miss")
    ).withColumn("is_miss", lit(True))

    keys = ["lifetime_seconds", "query_id"]
    duration_ms = col("time_to_finish")
    is_miss = col("is_miss")
    total_aggs = count("*").alias("statements"), F.sum(duration_ms).alias("total_ms")
    miss_aggs = count_if(is_miss).alias("misses"), F.sum(
        when(is_miss, duration_ms)
    ).alias("miss_ms")
    return (
        singletons.groupBy("query_id")
        .agg(*total_aggs, *miss_aggs)
        .withColumn("lifetime_seconds", explode(lit(lifetimes)))
        .unionByName(repeated.groupBy(keys).agg(*total_aggs, *miss_aggs))
        .unionByName(
            chained_misses.groupBy(keys).agg(*miss_aggs), allowMissingColumns=True
        )
        .fillna(0, ["misses", "miss_ms"])
        .groupBy(keys)
        .agg(
            F.sum("statements").alias("statements"),
            (F.sum("statements") - F.sum("misses")).alias("hits"),
            F.sum("total_ms").alias("total_ms"),
            (F.sum("total_ms") - F.sum("miss_ms")).alias("saved_ms"),
        )
    )


def _with_known_cache_outcomes(
    statements: DataFrame, lifetimes: list[int]
) -> DataFrame:
    """Return one row per statement and ``lifetime_seconds``, with an ``is_miss`` flag that is null if unresolved.

    A statement that starts at least one TTL after all earlier ones have ended is a miss regardless of which were
    cached, and starts a new session. Statements that start before its result expires are hits, as are all but the
    first with the same start time. The first unresolved statement in a session is always a miss, so the unresolved
    rows can be processed independently.
    """
    start = col("start")
    max_prior_end = col("reach")
    ordered = OrderedRows.of(
        statements, ["text"], ["start", "audit_id", "query_id", "time_to_finish"]
    )
    with_prior = ordered.before(
        previous_start=running_max("start"), reach=running_max("end")
    )
    materialized = replace(ordered, rows=materialize(with_prior.rows))

    expiries, outcomes = {}, {}
    for ttl in lifetimes:
        starts_session = max_prior_end.isNull() | (
            start >= max_prior_end + ttl * SECOND
        )
        expiry_column = f"expiry_{ttl}"
        expiries[expiry_column] = running_max(
            when(starts_session, col("end") + ttl * SECOND)
        )
        is_hit = (start < col(expiry_column)) | (start == col("previous_start"))
        outcomes[f"is_miss_{ttl}"] = when(starts_session, True).when(is_hit, False)

    columns = ["text", "start", "end", "query_id", "time_to_finish"]
    classified = materialize(
        materialized.before(**expiries)
        .rows.withColumns(outcomes)
        .select(*columns, *outcomes)
    )
    outcome_by_ttl = map_from_arrays(lit(lifetimes), array(*outcomes))
    return classified.select(
        *columns, explode(outcome_by_ttl).alias("lifetime_seconds", "is_miss")
    )


def _find_cache_misses(unresolved: DataFrame) -> DataFrame:
    keys = ["text", "lifetime_seconds"]
    is_expiry = col("is_expiry")
    expiry = col("end") + col("lifetime_seconds").cast("long") * SECOND
    events = stack(lit(2), lit(False), col("start"), lit(True), expiry).alias(
        "is_expiry", "at"
    )
    events_desc = OrderedRows.of(
        unresolved.select("*", events), keys, [desc("at"), "is_expiry", "start"]
    )
    linked = events_desc.before(
        parent=running_min(when(~is_expiry, col("start")))
    ).rows.filter(is_expiry)
    start_nodes = events_desc.rows.groupBy(keys).agg(F.min("start").alias("node"))
    nodes = linked.select(
        *keys, col("start").alias("node"), "parent", "query_id", "time_to_finish"
    )
    return mark_paths(nodes, start_nodes, keys)
