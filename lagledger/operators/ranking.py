"""Top-k and global ranking operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lit, row_number

from lagledger.operators.ordered import SLICE, OrderedRows, running_sum

_GROUP_LIMIT_THRESHOLD = "spark.sql.optimizer.windowGroupLimitThreshold"


def desc_with_tiebreakers(metric: Column | str, *tiebreakers: str) -> list[Column]:
    """Build a sort order of ``metric`` descending, then ``tiebreakers`` ascending. Nulls always sort last."""
    return [desc_nulls_last(metric), *map(asc_nulls_last, tiebreakers)]


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows. Each task keeps only its local top ``k``, which avoids a full sort."""
    return df.orderBy(*order_by).limit(k)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Each task limits every group to ``k`` rows before the shuffle. Spark applies this window group limit only up to a
    threshold on ``k``, so a larger ``k`` raises the session's threshold. This does not affect any query's result.
    """
    conf = df.sparkSession.conf
    if k > int(conf.get(_GROUP_LIMIT_THRESHOLD)):
        conf.set(_GROUP_LIMIT_THRESHOLD, k)
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= k)


def rank_all(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a ``rank`` column with a global 1-based row number, computed in parallel."""
    indexed = OrderedRows.of(df, [], order_by).before(rank=running_sum(lit(1))).rows
    return indexed.withColumn("rank", col("rank") + 1).drop(SLICE)
