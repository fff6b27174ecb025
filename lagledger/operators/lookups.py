"""Skew-aware joins to lookup tables with one row per join key."""

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from lagledger.functions.text import full_name
from lagledger.sinks.scratch import materialize
from lagledger.sources import Logs, Table
from lagledger.sources.schemas import API_CALLS, QUERY_AUDIT
from lagledger.sources.store import Bucketing

# Number of salt buckets a key would get if it held every row. Also bounds the number of salted keys.
TOTAL_SALT_BUCKETS = 10_000
# Lookup table buckets up to this size are hash-joined in memory, which avoids sorting the probe side.
HASHED_BUCKET_BYTES = 32 * 1024 * 1024

# Hot keys cached by DataFrame and join columns, so that repeated joins compute them only once.
_hot_keys_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], DataFrame]] = (
    WeakKeyDictionary()
)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    origin: DataFrame | None = None,
    has_copies: bool = False,
) -> DataFrame:
    """Inner or left join to a lookup table that is unique by ``on``. Set ``has_copies`` to deduplicate it first.

    A table within the session's broadcast threshold is broadcast. A larger one uses a shuffle join, with each
    hot key salted in proportion to its share of the rows. Only the hot keys' lookup rows are replicated.
    Detecting hot keys takes an extra scan of the join keys in ``rows``. If ``rows`` is expensive to compute,
    pass the stored DataFrame it was filtered or aggregated from as ``origin`` to count keys there instead.
    """
    if fits_broadcast(table):
        return rows.join(
            broadcast(table.dropDuplicates(list(on)) if has_copies else table),
            list(on),
            how,
        )

    hot_keys_df = broadcast(
        _find_hot_keys(rows if origin is None else origin, tuple(on))
    )
    n_salts = coalesce("_lanes", lit(1))
    # Salt by input partition id: unlike a row hash it also spreads exact duplicates, and unlike a
    # random number it is deterministic across task retries.
    salted_df = rows.withColumn("_key", struct(*on)).join(hot_keys_df, "_key", "left")
    salted_df = salted_df.withColumn("_lane", spark_partition_id() % n_salts).drop(
        "_key", "_lanes"
    )
    replicated_df = table.withColumn("_key", struct(*on)).join(
        hot_keys_df, "_key", "left"
    )
    replicated_df = replicated_df.withColumn(
        "_lane", explode(sequence(lit(0), n_salts - 1))
    ).drop("_key", "_lanes")
    # Deduplicating here reuses the join's shuffle.
    replicated_df = (
        replicated_df.dropDuplicates([*on, "_lane"]) if has_copies else replicated_df
    )
    return salted_df.join(replicated_df, [*on, "_lane"], how).drop("_lane")


def bucket_lookup(
    rows: DataFrame, table: DataFrame, on: str, bucketing: Bucketing, how: str = "inner"
) -> DataFrame:
    """Join like :func:`lookup`, but without a shuffle, when both sides are identically bucketed by ``on``.

    One task joins a whole bucket, so a hot key would overload it. Rows with hot or null keys are therefore read
    separately in regular splits, and their lookup rows are broadcast. Files are sorted by key, which lets each
    of the two scans skip most of the other's row groups.
    """
    key = col(on)
    is_hot = col(on).isin(bucketing.busy_keys)
    join_hint = (
        "shuffle_hash"
        if _estimate_size_bytes(table) <= HASHED_BUCKET_BYTES * bucketing.n_buckets
        else "merge"
    )
    joined_df = rows.filter(key.isNotNull() & ~is_hot).join(
        table.hint(join_hint), on, how
    )
    return joined_df.unionByName(
        rows.filter(key.isNull() | is_hot).join(
            broadcast(table.filter(is_hot)), on, how
        )
    )


def salted_lookup(
    rows: DataFrame, table: DataFrame, on: str, skew: Bucketing, how: str = "inner"
) -> DataFrame:
    """Join like :func:`lookup`, using known hot keys to skip detection. Hot and null keys get one salt per bucket."""
    n_salts = when(isnull(on) | col(on).isin(skew.busy_keys), skew.n_buckets).otherwise(
        1
    )
    replicated_df = table.withColumn("_lane", explode(sequence(lit(0), n_salts - 1)))
    return (
        rows.withColumn("_lane", spark_partition_id() % n_salts)
        .join(replicated_df, [on, "_lane"], how)
        .drop("_lane")
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the planner sizes a table within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(table) <= threshold


def _estimate_size_bytes(table: DataFrame) -> int:
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _find_hot_keys(rows: DataFrame, on: tuple[str, ...]) -> DataFrame:
    """Return the keys, including null, that need salting. There are fewer than ``TOTAL_SALT_BUCKETS`` of them."""
    cache = _hot_keys_cache.setdefault(rows, {})
    if on not in cache:
        counts_df = rows.groupBy(*on).agg(count("*").alias("_rows"))
        row_fraction = col("_rows") / counts_df.agg(F.sum("_rows")).scalar()
        n_salts = least(ceil(row_fraction * TOTAL_SALT_BUCKETS), col("_rows")).cast(
            "int"
        )
        hot_keys_df = counts_df.select(
            struct(*on).alias("_key"), n_salts.alias("_lanes")
        ).filter(col("_lanes") > 1)
        # Both sides of a join must see the same salt counts, even if the source is still being written to.
        cache[on] = materialize(hot_keys_df.repartition(1))
    return cache[on]


def select_user_names(users: DataFrame, id_column: str = "user_id") -> DataFrame:
    """Select each user's id as ``id_column`` and full name as ``name``."""
    name = full_name(col("first_name"), col("last_name"))
    return users.select(col("user_id").alias(id_column), name.alias("name"))


def with_runner_name(rows: DataFrame, logs: Logs, how: str = "inner") -> DataFrame:
    """Add the user ``name`` for ``run_by`` to rows derived from the audit log."""
    return _with_user_name(rows, logs, QUERY_AUDIT, how)


def with_caller_name(rows: DataFrame, logs: Logs, how: str = "inner") -> DataFrame:
    """Add the user ``name`` for ``user_id`` to rows derived from the API log."""
    return _with_user_name(rows, logs, API_CALLS, how)


def _with_user_name(
    rows: DataFrame, logs: Logs, log_table: Table, how: str
) -> DataFrame:
    names_df = select_user_names(logs.users, log_table.user_column)
    bucketing = logs.user_buckets(log_table)
    if bucketing is None or fits_broadcast(names_df):
        return lookup(
            rows, names_df, [log_table.user_column], how, logs.read(log_table)
        )
    return bucket_lookup(rows, names_df, log_table.user_column, bucketing, how)


def with_title(rows: DataFrame, logs: Logs, how: str = "inner") -> DataFrame:
    """Add the saved query's ``title`` to rows derived from the audit log."""
    skew = logs.noted_skew(QUERY_AUDIT, "query_id")
    if skew is None or fits_broadcast(logs.saved_queries):
        return lookup(rows, logs.saved_queries, ["query_id"], how, logs.query_audit)
    return salted_lookup(rows, logs.saved_queries, "query_id", skew, how)


def with_known_flag(
    rows: DataFrame, key: str, ids: DataFrame, flag_column: str, origin: DataFrame
) -> DataFrame:
    """Add a boolean ``flag_column`` for whether ``key`` is in ``ids``, a single-column DataFrame of unique values.

    If ``ids`` is too large to broadcast, join to the keys of ``origin`` that are *not* in it instead.
    That set is usually much smaller, which avoids shuffling ``rows``.
    """
    ids = ids.toDF(key)
    if fits_broadcast(ids):
        joined_df = lookup(rows, ids.withColumn(flag_column, lit(True)), [key], "left")
        return joined_df.withColumn(flag_column, col(flag_column).isNotNull())
    unmatched_df = materialize(
        origin.select(key).distinct().join(ids, key, "left_anti")
    )
    joined_df = lookup(
        rows, unmatched_df.withColumn(flag_column, lit(False)), [key], "left", origin
    )
    return joined_df.withColumn(
        flag_column, coalesce(flag_column, col(key).isNotNull())
    )
