"""Mix the sources of a corpus to target weights using systematic sampling (Madow, 1949).

Each document occupies an interval in the cumulative sum of its source's expected copy counts. The intervals are
shifted by one random offset per source, and a document is emitted once for every integer in its interval. Each
expected count is therefore rounded down or up, and rounding errors never accumulate. Sorting the documents by size
extends this guarantee from copies to words: a source misses its target by less than its longest document.

No task runs Python, and no source is confined to a single task. The number of sources is unbounded.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from lagledger.functions.numbers import divide_truncated
from lagledger.llm.words import word_count
from lagledger.operators.copies import expand_copies
from lagledger.operators.lookups import lookup
from lagledger.operators.ordered import OrderedRows, running_sum
from lagledger.sinks.scratch import materialize

# Expected copy counts use fixed-point arithmetic so that their sums don't depend on summation order.
PARTS_PER_COPY = 1 << 40

_FULL_PRECISION_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyyMMdd HHmmss.SSSSSSXXX",
    "timestampNTZFormat": "yyyyMMdd HHmmss.SSSSSS",
}

Weights = DataFrame | Mapping[str | None, float]


class MixConfig(NamedTuple):
    """Sampling settings: take ``budget`` times the corpus word count, with at most ``max_epochs`` epochs per source."""

    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0


def plan_mix(
    documents: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute each document's copy count from ``doc_id``, ``source`` and ``text``, without shuffling any text.

    ``weights`` is a DataFrame of ``source`` and ``weight``, or an equivalent mapping. The budget is allocated to the
    sources by weight. Any allocation a source cannot fill within ``max_epochs`` is redistributed in the same way.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and
    ``target``, and ``copies``. The result is deterministic for the same rows and seed, regardless of partitioning.

    A null source is treated as its own source. Sources with a missing, null or negative weight are not sampled, and
    duplicate weights for a source are summed. Null or blank text has size 0 and no copies. Documents of equal size
    are ordered by a hash of their id. Duplicate rows and null ids are treated as ordinary documents, extra columns
    are ignored, and empty input returns no rows.
    """
    return _build_mix_plan(
        documents.select(*_document_key_columns(), lit(0).alias("content")),
        weights,
        config,
    ).drop("content")


def mix_documents(
    documents: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row, with all its columns, by its copy count from :func:`plan_mix`.

    Rows with the same id, source and size may swap copy counts. Only one row of each set of duplicates is shuffled.
    Empty input returns no rows.
    """
    row = struct("*")
    content_hash = unhex(
        sha2(to_json(row, _FULL_PRECISION_TIMESTAMP_OPTIONS), 256)
    ).alias("content")
    plan = _build_mix_plan(
        documents.select(*_document_key_columns(), content_hash), weights, config
    )
    copy_counts = (
        plan.groupBy("content")
        .agg(F.sum("copies").alias("copies"))
        .filter(col("copies") > 0)
    )
    deduplicated = documents.select(content_hash, row.alias("row")).dropDuplicates(
        ["content"]
    )
    return expand_copies(
        materialize(deduplicated.join(copy_counts, "content").drop("content"))
    ).select("row.*")


def compute_source_targets(
    source_sizes: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add a ``target`` word count to a DataFrame with one row per ``source`` and its ``source_size``.

    Uses water-filling: every source gets the same *level* of words per unit of weight, up to its cap. Sources are
    sorted by when they reach their cap, and each yields a candidate level at which all earlier sources are capped and
    the rest share the remaining budget. The true level is the largest candidate, so no iterative redistribution is
    needed. Empty input returns no rows.
    """
    if config.budget < 0 or config.max_epochs <= 0:
        raise ValueError(
            "the budget must not be negative, and max_epochs must be positive"
        )
    source_weights = _weights_to_dataframe(weights, source_sizes).select(
        col("source").cast("string"),
        greatest(col("weight").cast("decimal(24, 12)"), lit(0)).alias("weight"),
    )
    combined = source_sizes.select("source", "source_size").unionByName(
        source_weights, allowMissingColumns=True
    )
    sources = combined.groupBy("source").agg(
        F.sum("source_size").alias("source_size"), F.sum("weight").alias("weight")
    )
    sources = materialize(sources.filter(col("source_size").isNotNull()))

    weighted = sources.filter(col("weight") > 0)
    ordered = OrderedRows.of(
        weighted, [], [col("source_size") / col("weight").cast("double"), "source"]
    )
    prefix_sums = ordered.before(
        full_words=running_sum("source_size"), full_weight=running_sum("weight")
    ).rows
    remaining_words = (
        sources.agg(F.sum("source_size")).scalar() * config.budget
        - col("full_words") * config.max_epochs
    )
    remaining_weight = weighted.agg(F.sum("weight")).scalar().cast("double") - col(
        "full_weight"
    ).cast("double")
    level = (
        prefix_sums.select(try_divide(remaining_words, remaining_weight).alias("level"))
        .agg(F.max("level"))
        .first()[0]
        or 0.0
    )

    uncapped_target = coalesce(col("weight").cast("double"), lit(0.0)) * level
    target = least(uncapped_target, col("source_size") * float(config.max_epochs))
    return sources.select("source", "source_size", target.alias("target"))


def _document_key_columns() -> list[Column]:
    return [
        col("doc_id").cast("long"),
        col("source").cast("string"),
        word_count(col("text")).alias("size"),
    ]


def _build_mix_plan(
    doc_sizes: DataFrame, weights: Weights, config: MixConfig
) -> DataFrame:
    # The row id is only a tiebreaker, so that otherwise identical rows can also be distributed across tasks.
    doc_sizes = materialize(
        doc_sizes.withColumn("number", monotonically_increasing_id())
    )
    targets = compute_source_targets(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights,
        config,
    )
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct("source").alias("key")
    with_targets = lookup(
        doc_sizes.select("*", join_key),
        targets.select(join_key, "source_size", "target"),
        ["key"],
    ).drop("key")

    scaled_copies = when(
        col("size") > 0, F.round(col("target") / col("source_size") * PARTS_PER_COPY)
    ).otherwise(0)
    sort_keys = ["size", xxhash64(lit(config.seed), "doc_id"), "content", "number"]
    ordered = OrderedRows.of(
        with_targets.withColumn("expected", scaled_copies.cast("decimal(24, 0)")),
        ["source"],
        sort_keys,
    )
    start = col("before") + pmod(
        xxhash64(lit(config.seed), "source"), lit(PARTS_PER_COPY)
    )
    copies = divide_truncated(
        start + col("expected"), PARTS_PER_COPY
    ) - divide_truncated(start, PARTS_PER_COPY)
    return ordered.before(before=running_sum("expected")).rows.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        "content",
    )


def _weights_to_dataframe(weights: Weights, reference_df: DataFrame) -> DataFrame:
    if isinstance(weights, DataFrame):
        return weights
    sources = lit(list(weights)).cast("array<string>").alias("source")
    values = lit(list(weights.values())).cast("array<double>").alias("weight")
    return reference_df.sparkSession.range(1, numPartitions=1).select(
        inline(arrays_zip(sources, values))
    )
