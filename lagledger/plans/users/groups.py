"""Groups of users and the saved queries they share."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    count_if,
    lit,
    substring_index,
    when,
)

from lagledger.operators.graphs import connected_components
from lagledger.operators.lookups import lookup, with_runner_name, with_title
from lagledger.sinks.scratch import materialize
from lagledger.sources import Logs, Source


def usage_groups(
    spark: SparkSession, source: Source, *, min_days: int = 3, max_links: int = 10
) -> DataFrame:
    """Cluster users and saved queries into groups that could each be served by a dedicated replica.

    An edge links a user to each query they ran on at least ``min_days`` days. Users and queries with a degree
    above ``max_links`` are considered site-wide and excluded. Each group is a connected component of the
    remaining graph, identified by its smallest user id.
    """
    logs = Logs(spark, source)
    frequent_pairs = (
        logs.query_audit.groupBy("run_by", "query_id")
        .agg(count_distinct(col("time_of_exec").cast("date")).alias("days"))
        .filter(col("days") >= min_days)
    )
    links = filtered_links = materialize(
        with_title(with_runner_name(frequent_pairs, logs), logs).select(
            "run_by", "query_id"
        )
    )
    for node_col in links.columns:
        low_degree_nodes = (
            links.groupBy(node_col)
            .count()
            .filter(col("count") <= max_links)
            .drop("count")
        )
        filtered_links = lookup(
            filtered_links, low_degree_nodes, [node_col], origin=links
        )

    edges = filtered_links.select(
        concat_ws(":", lit("user"), "run_by").alias("one"),
        concat_ws(":", lit("query"), "query_id").alias("other"),
    )
    members = materialize(
        connected_components(edges).select(
            substring_index("node", ":", 1).alias("kind"),
            substring_index("node", ":", -1).cast("long").alias("id"),
            "component",
        )
    )
    is_user = col("kind") == "user"
    groups = members.groupBy("component").agg(
        F.min(when(is_user, col("id"))).alias("group_id"),
        count_if(is_user).alias("group_users"),
        count_if(~is_user).alias("group_queries"),
    )
    return lookup(members, groups, ["component"]).drop("component")
