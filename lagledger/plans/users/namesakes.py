"""Detect likely duplicate accounts by matching normalized names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from lagledger.functions.statements import FIRST_PAGE_CLAUSE
from lagledger.functions.text import full_name
from lagledger.operators.filters import filter_reportable_rows
from lagledger.operators.lookups import lookup
from lagledger.operators.namesakes import with_name_match_groups
from lagledger.sinks.scratch import materialize
from lagledger.sources import Logs, Source


def match_namesake_accounts(
    spark: SparkSession, source: Source, *, paging_clause: str = FIRST_PAGE_CLAUSE
) -> DataFrame:
    """Return accounts whose names match ignoring case, accents and whitespace, with each account's query usage.

    Each group is identified by its smallest user id. That user's name is the ``shown_name``, under which the
    saved-query reports merge the group when name folding is enabled. ``log_rows`` counts the account's reportable
    audit rows over the full history, and ``group_rows`` is the total for its group.
    """
    logs = Logs.for_reports(spark, source)
    matched_users = with_name_match_groups(logs.users).filter(col("accounts") > 1)
    audit_counts = (
        filter_reportable_rows(logs.query_audit, paging_clause)
        .groupBy(col("run_by").alias("user_id"))
        .count()
    )
    accounts = materialize(
        matched_users.join(audit_counts, "user_id", "left").select(
            "user_id",
            full_name(col("first_name"), col("last_name")).alias("name"),
            col("first.user_id").alias("group_id"),
            full_name(col("first.first_name"), col("first.last_name")).alias(
                "shown_name"
            ),
            "accounts",
            coalesce("count", lit(0)).alias("log_rows"),
        )
    )
    group_totals = accounts.groupBy("group_id").agg(
        F.sum("log_rows").alias("group_rows")
    )
    return lookup(accounts, group_totals, ["group_id"]).select(
        *accounts.columns, "group_rows"
    )
