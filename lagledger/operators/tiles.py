"""Salted many-to-many join for keys that are skewed on both sides."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lagledger.operators.lookups import lookup
from lagledger.sinks.scratch import materialize

TILE_ROWS = 512


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames, salting each hot key into tiles of about ``TILE_ROWS`` rows per side.

    Spark's skew join optimization uses input size in bytes, so it misses keys whose cost comes from output fan-out.
    Both inputs are read twice.
    """
    tagged_keys = left.select(*on, lit(True).alias("_left")).union(
        right.select(*on, lit(False))
    )
    salt_counts = tagged_keys.groupBy(*on).agg(
        ceil(count_if("_left") / TILE_ROWS).alias("_row"),
        ceil(count_if(~col("_left")) / TILE_ROWS).alias("_column"),
    )
    hot_keys = materialize(salt_counts.filter(greatest("_row", "_column") > 1))
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = [*on, "_row", "_column"]

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), greatest(salt_col, lit(1)))
        replica = explode(sequence(lit(0), greatest(replica_col, lit(1)) - 1))
        joined = lookup(df, hot_keys, on, "left").filter(
            ~col(replica_col).eqNullSafe(0)
        )
        return (
            joined.withColumn(salt_col, salt)
            .withColumn(replica_col, replica)
            .repartition(num_partitions, *join_keys)
        )

    return (
        add_salt(left, "_row", "_column")
        .join(add_salt(right, "_column", "_row"), join_keys)
        .drop("_row", "_column")
    )
