"""Cluster slow statements into families that could benefit from the same fix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    get,
    regexp_extract,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lagledger.functions.numbers import clamp_non_negative
from lagledger.functions.statements import (
    extract_predicate_columns,
    extract_table_names,
    normalize_statement,
)
from lagledger.functions.text import fingerprint
from lagledger.operators.graphs import find_chain_roots
from lagledger.operators.lookups import lookup
from lagledger.plans.statements.shapes import statements_with_shape
from lagledger.sinks.scratch import materialize
from lagledger.sources import Logs, Source


def statement_families(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster statement shapes into families whose members differ only in some fields, joins or filters.

    A fix depends on a shape's subject (SQL verb and first table) and its features (joined tables and filter
    columns). Shapes with the same subject are neighbours if their feature sets are equal, or overlap with at
    most one feature unique to each. Every shape links to its costliest neighbour if that one ranks higher,
    and shapes that reach the same root (the head) form a family. This is mode-seeking clustering, so the
    number of families is determined by the data.

    Returns one row per shape, with its family's id, head and totals. Backups are excluded, as no fix applies to them.
    """
    shapes = materialize(_extract_shape_features(Logs(spark, source)))
    members = materialize(
        shapes.join(
            find_chain_roots(_link_to_costliest_neighbours(shapes)), "node", "left"
        ).select(
            coalesce("root", "node").alias("family_id"),
            col("root").isNull().alias("is_head"),
            "shape",
            "statements",
            "total_us",
        )
    )
    families = members.groupBy("family_id").agg(
        F.max(when(col("is_head"), col("shape"))).alias("family_head"),
        count("*").alias("family_shapes"),
        F.sum("statements").alias("family_statements"),
        F.sum("total_us").alias("family_us"),
    )
    return lookup(members, families, ["family_id"]).drop("is_head")


def _extract_shape_features(logs: Logs) -> DataFrame:
    """Return each shape's cost, ``subject`` and features (``traits``). Statements without tables use their tokens."""
    normalized_sql = col("outline")
    tables = col("tables")
    first_table = get(tables, 0)
    filters = transform(
        F.filter(
            extract_predicate_columns(normalized_sql),
            lambda column: column.use != "join",
        ),
        lambda column: concat_ws(".", column.table_name, column.column_name),
    )
    features = coalesce(
        concat(array_remove(tables, first_table), filters),
        split(normalized_sql, r"\W+"),
    )
    return (
        statements_with_shape(logs)
        .groupBy("shape")
        .agg(
            count("*").alias("statements"),
            F.sum(clamp_non_negative(col("query_time"))).alias("total_us"),
            # Shapes have digits stripped from identifiers, so extract the features from a sample statement.
            normalize_statement(F.min("sql_text")).alias("outline"),
        )
        .withColumn("tables", extract_table_names(normalized_sql))
        .select(
            "shape",
            "statements",
            "total_us",
            sha2("shape", 256).alias("node"),
            concat_ws(
                ":", regexp_extract(normalized_sql, "[a-z]+", 0), first_table
            ).alias("subject"),
            sort_array(array_distinct(features)).alias("traits"),
        )
    )


def _link_to_costliest_neighbours(shapes: DataFrame) -> DataFrame:
    """Return edges from each shape to a costlier neighbour, its ``parent``. Increasing cost keeps the graph acyclic.

    Each shape gets a blocking key for its full feature set and for each leave-one-out subset. Its neighbours are
    exactly the shapes that share a key, so one maximum per key finds the costliest without a pairwise self-join.
    """
    droppable = F.filter("traits", lambda _: size("traits") > 1)
    variants = array_append(
        transform(droppable, lambda feature: array_remove("traits", feature)),
        col("traits"),
    )
    keyed_shapes = materialize(
        shapes.withColumn("variant", explode(variants)).select(
            fingerprint(concat_ws(" ", "subject", "variant")).alias("key"),
            "total_us",
            "node",
        )
    )
    costliest = keyed_shapes.groupBy("key").agg(
        F.max(struct("total_us", "node")).alias("costliest")
    )
    return (
        lookup(keyed_shapes, costliest, ["key"])
        .groupBy("node")
        .agg(F.max("costliest")["node"].alias("parent"))
        .filter(col("parent") != col("node"))
    )
