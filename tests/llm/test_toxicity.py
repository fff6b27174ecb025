"""Test the toxicity classifier on held-out documents. The insults are synthetic."""

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from lagledger.llm import toxicity
from lagledger.llm.arrays import mix_hash
from lagledger.llm.queries import is_held_out, read_table, toxicity_scores
from lagledger.llm.subwords import (
    BUCKETS,
    LONGEST,
    SHORTEST,
    SubwordModel,
    Subwords,
    fit_model,
)
from lagledger.llm.toxicity import drop_toxic, toxicity_score, train_toxicity_model
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_prose
from tests.support import sorted_tuples

TRAINING_DOCS = [
    (n, random_prose(n, 60) + (" you grumblewort" if n % 4 == 0 else " you"))
    for n in range(200)
]
LABELS = [(n, int(n % 4 == 0)) for n in range(200)]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").withColumn(
        "text", lit("extra")
    )


def score_texts(spark, model, texts) -> list[float]:
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", toxicity_score(spark, model, col("text"))
    )
    return [score for _, score in sorted_tuples(scored_df)]


@cache
def naive_hash(n_gram: str) -> np.ndarray:
    return (
        mix_hash(naive_hash(n_gram[:-1]) + ord(n_gram[-1]))
        if n_gram
        else np.zeros(1, np.uint64)
    )


def naive_buckets(text: str) -> list[int]:
    words = [f" {word.strip('«»,!')} " for word in text.lower().split()]
    lengths = range(SHORTEST, LONGEST + 1)
    n_grams = (
        word[start : start + n]
        for word in words
        for n in lengths
        for start in range(len(word) - n + 1)
    )
    return [int(naive_hash(n_gram)[0]) % BUCKETS for n_gram in n_grams]


def naive_softmax(model: SubwordModel, text: str) -> np.ndarray:
    vectors = dict(zip(model.buckets.tolist(), model.vectors))
    zero = np.zeros(model.vectors.shape[1])
    mean = np.mean(
        [vectors.get(bucket, zero) for bucket in naive_buckets(text)] or [zero],
        axis=0,
        dtype=float,
    )
    logits = mean @ model.weights + model.bias
    return np.exp(logits - np.logaddexp(*logits))


@pytest.fixture(scope="module")
def model(spark):
    edge_case_docs = [(None, "no id"), (300, None), TRAINING_DOCS[0], TRAINING_DOCS[1]]
    edge_case_labels = [(None, 1), (300, 0), (1, None), (0, 0), (999, 1)]
    return train_toxicity_model(
        documents(spark, TRAINING_DOCS + edge_case_docs),
        labels(spark, LABELS + edge_case_labels),
    )


def test_detects_unseen_misspellings(spark, model):
    suffixes = ["GRUMBLEWORT!", "grumblew0rt", "grumbleworts", "grumbblewort", "friend"]
    scores = score_texts(
        spark, model, [f"{random_prose(1000, 40)} {suffix}" for suffix in suffixes]
    )
    assert [score >= 0.5 for score in scores] == [True, True, True, True, False]


def test_edge_case_texts_score_as_clean_and_long_text_is_not_truncated(
    spark, spread_out, model
):
    *edge_case_scores, long_text_score = score_texts(
        spark,
        model,
        [*EDGE_CASE_TEXTS, random_prose(1, 400_000) + " grumblewort" * 8000],
    )
    assert (
        all(0 <= score < 0.5 for score in edge_case_scores)
        and 0.5 < long_text_score <= 1
    )


def test_drop_toxic_preserves_clean_rows(spark, model):
    clean_df = documents(
        spark, [(1, None), (None, random_prose(7, 50)), (2, "hello"), (2, "hello")]
    )
    assert sorted_tuples(
        drop_toxic(clean_df.union(documents(spark, [(3, "a grumblewort")])), model)
    ) == sorted_tuples(clean_df)
    assert drop_toxic(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "bound", [{"examples_per_class": 30}, {"bytes_per_class": 11_000}]
)
def test_training_respects_per_class_limits(spark, monkeypatch, bound):
    def fit_model_spy(bags, classes):
        class_sizes.extend(np.bincount(classes))
        return fit_model(bags, classes)

    class_sizes = []
    monkeypatch.setattr(toxicity, "fit_model", fit_model_spy)
    model = train_toxicity_model(
        documents(spark, TRAINING_DOCS), labels(spark, LABELS), **bound
    )
    assert (
        25 <= min(class_sizes) <= max(class_sizes) <= 30
        and score_texts(spark, model, ["grumblewort"])[0] > 0.5
    )


def test_every_training_n_gram_has_an_embedding(model):
    assert set(model.buckets) == {
        bucket for _, text in TRAINING_DOCS for bucket in naive_buckets(text)
    }
    assert model.vectors.any(axis=1).all()


def test_scores_match_naive_forward_pass(spark, model):
    texts = [
        "",
        "a",
        "«Grumblewort», you! 漢字",
        *(f"{random_prose(n, 40 * n)} grumbl" for n in range(1, 6)),
    ]
    assert score_texts(spark, model, texts) == pytest.approx(
        [naive_softmax(model, text)[1] for text in texts], rel=1e-3
    )


def test_gradients_match_finite_differences():
    texts = ["ab abc ab", "abd", "", "b abd c", "abc"]
    classes = np.array([1, 0, 0, 1, 0])
    bags = Subwords(pa.array(texts)).bags()
    rng = np.random.default_rng(0)
    model = SubwordModel(
        bags.buckets,
        *(rng.normal(size=shape) for shape in [(len(bags.buckets), 3), (3, 2), 2]),
    )

    def compute_loss() -> float:
        log_losses = np.array(
            [
                -np.log(naive_softmax(model, text)[label])
                for text, label in zip(texts, classes)
            ]
        )
        return (log_losses[classes == 0].mean() + log_losses[classes == 1].mean()) / 2

    factors, *output_gradients = model.gradients(bags, classes)
    for params, gradient in zip(
        model[1:], [np.outer(factors, model.direction), *output_gradients]
    ):
        for index in np.ndindex(params.shape):
            loss_before = compute_loss()
            params[index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


@pytest.mark.parametrize(("rows", "expected"), [([], 1 / 3), ([(1, 0), (2, 0)], 1 / 5)])
def test_empty_or_single_class_labels_produce_constant_score(spark, rows, expected):
    model = train_toxicity_model(documents(spark, TRAINING_DOCS), labels(spark, rows))
    assert score_texts(spark, model, ["grumblewort", None]) == pytest.approx(
        [expected] * 2
    )


def test_held_out_documents_are_classified_without_label_leakage(
    spark, data_dir, tmp_path
):
    source_dir = data_dir / "sf0.01"
    labels_df = read_table(spark, source_dir, "labels")
    scored_df = toxicity_scores(spark, source_dir)
    held_out_rows = scored_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert sum(row.predicted == row.toxic for row in held_out_rows) >= 0.98 * len(
        held_out_rows
    )

    flipped_label = when(is_held_out(col("doc_id")), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(source_dir / "documents.parquet")
    assert sorted_tuples(toxicity_scores(spark, tmp_path)) == sorted_tuples(scored_df)


def test_held_out_recall_is_at_least_90_percent_on_large_sample(spark, data_dir):
    source_dir = data_dir / "sf0.1"
    held_out_df = (
        toxicity_scores(spark, source_dir)
        .filter("held_out")
        .join(read_table(spark, source_dir, "labels"), "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] >= 0.9 and positive_rate_by_label[0] <= 0.02
