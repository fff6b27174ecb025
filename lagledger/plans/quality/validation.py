"""Validate log rows and quarantine the invalid ones."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    coalesce,
    col,
    count_if,
    lit,
    octet_length,
    size,
    when,
    xxhash64,
)

from lagledger.files import SharedPath
from lagledger.functions.text import is_utf8
from lagledger.operators.copies import count_duplicates, expand_copies
from lagledger.operators.lookups import with_known_flag
from lagledger.operators.sieve import Sieve
from lagledger.session import run_concurrently
from lagledger.sinks.scratch import Output, materialize, output_folder
from lagledger.sinks.tables import overwrite_table
from lagledger.sources import LOGS, Logs, Source, Table
from lagledger.sources.folder import table_path
from lagledger.sources.schemas import API_CALLS, QUERY_AUDIT, SAVED_QUERIES, USERS

DUPLICATE_RULE = "repeated"


def validate_logs(
    spark: SparkSession, source: Source, *, output: Output = None
) -> DataFrame:
    """Check the three logs for data quality issues that silently distort reports, and count failing rows per rule.

    Invalid rows are written to ``<output>/quarantine`` with their ``broken_rules``, and valid rows to
    ``<output>/clean``. Every input row goes to exactly one of the two. Duplicates after the first occurrence fail
    the ``repeated`` rule, and ``any`` counts the rows that fail at least one rule. The lookup tables are also
    copied to the clean folder, so it can be used as the source of any job.
    """
    logs = Logs(spark, source)
    logs.check_all_tables()
    folder = output_folder(spark, output)
    logs.check_apart_from(folder / "clean", folder / "quarantine")
    for table in (USERS, SAVED_QUERIES):
        overwrite_table(logs.read(table), table_path(folder / "clean", table))
    counts = run_concurrently(
        spark, lambda table: _validate_table(logs, table, folder), LOGS
    )
    return reduce(DataFrame.unionByName, counts)


def _validate_table(logs: Logs, table: Table, folder: SharedPath) -> DataFrame:
    log_df = logs.read(table)
    columns = table.schema.names
    key = col(table.id_column) if table.id_column else xxhash64(*columns)
    # Compare full rows only for possible duplicate keys, to avoid shuffling the text columns of all other rows.
    bloom = Sieve(
        log_df.groupBy(key.alias("key")).count().filter(col("count") > 1), "key"
    )
    duplicate_counts = materialize(count_duplicates(bloom.passing(log_df, key)))
    deduped, rules = _build_validation_rules(
        bloom.stopped(log_df, key).withColumn("copies", lit(1)).union(duplicate_counts),
        logs,
        table,
    )
    failed_rules = array_compact(
        array(*(when(condition, rule) for rule, condition in rules.items()))
    )
    validated = deduped.select(*columns, failed_rules.alias("broken_rules"), "copies")

    is_invalid = size("broken_rules") > 0
    duplicates = validated.filter(col("copies") > 1).withColumns(
        {
            "broken_rules": array_append("broken_rules", DUPLICATE_RULE),
            "copies": col("copies") - 1,
        }
    )
    rejected = (
        validated.filter(is_invalid)
        .drop("copies")
        .unionByName(expand_copies(duplicates))
    )
    clean = overwrite_table(
        validated.filter(~is_invalid).select(columns),
        table_path(folder / "clean", table),
    )
    quarantine = overwrite_table(rejected, table_path(folder / "quarantine", table))

    failure_counts = {
        rule: count_if(array_contains("broken_rules", rule))
        for rule in [*rules, DUPLICATE_RULE]
    }
    failure_counts["any"] = F.count("broken_rules")
    counts = quarantine.unionByName(clean, allowMissingColumns=True).agg(
        F.count("*").alias("total_rows"),
        *(count.alias(rule) for rule, count in failure_counts.items())
    )
    by_rule = counts.unpivot("total_rows", list(failure_counts), "rule", "failing_rows")
    return by_rule.select(
        lit(table.name).alias("table_name"), "rule", "failing_rows", "total_rows"
    )


def _build_validation_rules(
    df: DataFrame, logs: Logs, table: Table
) -> tuple[DataFrame, dict[str, Column]]:
    """Return ``df`` with the lookup flags the rules need, and a mapping of rule name to failure condition."""
    log_df = logs.read(table)
    user_ids = logs.users.select("user_id")
    if table is QUERY_AUDIT:
        df = with_known_flag(df, "run_by", user_ids, "known_user", log_df)
        df = with_known_flag(
            df, "query_id", logs.saved_queries.select("query_id"), "known_query", log_df
        )
        return df, {
            **_missing_value_rules(table, "time_to_finish", "query_sql"),
            "negative_duration": col("time_to_finish") < 0,
            "unknown_user": ~col("known_user"),
            "unknown_query": col("query_id").isNotNull() & ~col("known_query"),
        }
    if table is API_CALLS:
        df = with_known_flag(df, "user_id", user_ids, "known_user", log_df)
        return df, {
            **_missing_value_rules(table, "call_end_time", "url"),
            "negative_duration": col("call_end_time") < col("call_start_time"),
            "unknown_user": ~col("known_user"),
        }
    return df, {
        **_missing_value_rules(table, "query_time", "sql_text"),
        "negative_duration": col("query_time") < 0,
        "bad_utf8": ~is_utf8(col("sql_text")),
    }


def _missing_value_rules(
    table: Table, duration_column: str, text_column: str
) -> dict[str, Column]:
    return {
        "no_time": col(table.time_column).isNull(),
        "no_duration": col(duration_column).isNull(),
        "no_text": coalesce(octet_length(text_column), lit(0)) == 0,
    }
