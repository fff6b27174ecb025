"""Train a toxicity classifier on a small labelled sample and score a full corpus."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64

from lagledger.llm.batches import (
    sanitize_text,
    prepare_workers,
    steps,
    select_sanitized_texts,
)
from lagledger.llm.subwords import EMBEDDING_DIM, SubwordModel, Subwords, fit_model
from lagledger.sinks.scratch import materialize


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    examples_per_class: int = 10_000,
    bytes_per_class: int = 6_000_000,
) -> SubwordModel:
    """Fit a bag-of-subwords classifier to ``labels``, which has columns ``doc_id`` and ``toxic`` (0 or 1).

    Training uses a bounded sample of untruncated texts. Each class is sampled in hash order, up to
    ``examples_per_class`` texts and ``bytes_per_class`` total bytes. Every hashed n-gram in the sample gets an embedding.

    Null labels and labels with no matching document are ignored. An id with conflicting labels is treated as toxic,
    and texts are deduplicated within each class. If either class has no examples, the model predicts the smoothed
    toxic class prior for every text, which is 1/3 when either input is empty.
    """
    examples = _sample_training_examples(
        documents, labels, examples_per_class, bytes_per_class
    )
    targets = examples["label"].to_numpy()
    if (class_counts := np.bincount(targets, minlength=2)).all():
        return fit_model(Subwords(examples["text"].combine_chunks()).bags(), targets)
    return SubwordModel(
        np.zeros(0, int),
        np.zeros((0, EMBEDDING_DIM)),
        np.zeros((EMBEDDING_DIM, 2)),
        np.log(class_counts + [2, 1]),
    )


def toxicity_score(spark: SparkSession, model: SubwordModel, text: Column) -> Column:
    """Return the probability that a whole text is toxic. Null or empty text scores like out-of-vocabulary text.

    Features are averaged over the text, so non-toxic words dilute toxic ones. A passage detected in a text as long as
    the training examples is usually missed in one ten times as long.
    """
    prepare_workers(spark)
    scorer_broadcast = spark.sparkContext.broadcast(model.scorer())

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in steps(pa.record_batch({"text": texts}) for texts in batches):
            yield pa.array(scorer_broadcast.value.probabilities(batch["text"]))

    return score(sanitize_text(text))


def drop_toxic(
    documents: DataFrame, model: SubwordModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to rows whose ``text`` scores below the threshold, leaving all columns unchanged.

    Each row is scored independently, including duplicates and rows with null ids. Empty input returns no rows.
    """
    return documents.filter(
        toxicity_score(documents.sparkSession, model, col("text")) < threshold
    )


def _sample_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_class: int,
    bytes_per_class: int,
) -> pa.Table:
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("label")
    )
    doc_labels = doc_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    non_toxic, toxic = (
        doc_labels.filter(col("label") == n)
        .orderBy(xxhash64("doc_id"))
        .limit(examples_per_class)
        for n in (0, 1)
    )
    candidates = select_sanitized_texts(documents).join(
        broadcast(materialize(non_toxic.union(toxic))), "doc_id"
    )
    candidates = candidates.select(
        "text", "label", octet_length("text").alias("n_bytes")
    ).distinct()
    candidates = materialize(
        candidates.filter(col("n_bytes") <= bytes_per_class).withColumn(
            "order", xxhash64("*")
        )
    )

    # Safe to collect: only a size and a sort key for each of at most ``examples_per_class`` examples per class.
    sizes = candidates.drop("text").toArrow().sort_by("order")
    within_budget = lit(False)
    for label in (0, 1):
        class_rows = sizes.filter(sizes["label"].to_numpy() == label)
        if n_within_budget := np.searchsorted(
            class_rows["n_bytes"].to_numpy().cumsum(), bytes_per_class, side="right"
        ):
            within_budget |= (col("label") == label) & (
                col("order") <= class_rows["order"][n_within_budget - 1].as_py()
            )
    return candidates.filter(within_budget).toArrow().sort_by("order")
