"""Attribute slow statements to the audited queries that issued them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, when

from lagledger.functions.text import fingerprint
from lagledger.functions.times import SECOND, to_micros
from lagledger.operators.lookups import lookup, with_runner_name
from lagledger.operators.nearest import nearest_event
from lagledger.sinks.scratch import materialize
from lagledger.sources import Logs, Source

# Maximum clock skew allowed between the application and the database when matching statement start times.
MATCH_TOLERANCE = 2 * SECOND


def attribute_slow_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Join each slow statement to its originating audit row, saved query and user, if there is a match.

    Matches on identical SQL text and the nearest start time within two seconds. Ties go to the smallest audit ID.
    """
    logs = Logs(spark, source)
    statements = materialize(matchable_statements(logs.slow_log))
    audit_rows = matchable_audit_rows(logs.query_audit)
    audit_columns = ["audit_id", "query_id", "run_by"]
    nearest = nearest_event(
        statements.dropna(subset="text"),
        audit_rows,
        "text",
        MATCH_TOLERANCE,
        audit_columns,
    )
    matches = materialize(with_runner_name(nearest, logs, "left"))
    attributed = lookup(statements, matches, ["text", "at"], "left")
    return attributed.select("start_time", "db", "query_time", *audit_columns, "name")


def matchable_statements(slow_log: DataFrame) -> DataFrame:
    """Return statements that have a start time (``at``), with a SQL fingerprint (``text``), or null if no SQL."""
    text_hash = when(octet_length("sql_text") > 0, fingerprint(col("sql_text")))
    return slow_log.filter(col("start_time").isNotNull()).select(
        text_hash.alias("text"),
        to_micros(col("start_time")).alias("at"),
        "start_time",
        "db",
        "query_time",
    )


def matchable_audit_rows(audit: DataFrame) -> DataFrame:
    """Return audit rows that have a start time (``at``) and non-empty SQL, with its fingerprint (``text``)."""
    return audit.filter(
        col("time_of_exec").isNotNull() & (col("query_sql") != "")
    ).select(
        fingerprint(col("query_sql")).alias("text"),
        to_micros(col("time_of_exec")).alias("at"),
        "audit_id",
        "query_id",
        "run_by",
    )
