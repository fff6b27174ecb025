"""Jobs that run each operator on a directory of Parquet tables. Long outputs are reported as digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    format_string,
    get,
    lit,
    sha2,
    size,
    transform,
)

from lagledger.functions.numbers import divide_truncated
from lagledger.llm.bpe import encode_documents
from lagledger.llm.exact_dedup import mark_exact_duplicates
from lagledger.llm.jaccard import find_near_duplicate_components
from lagledger.llm.line_dedup import drop_repeated_lines
from lagledger.llm.mixing import MixConfig, plan_mix
from lagledger.llm.packing import pack_documents
from lagledger.llm.periodic_runs import collapse_periodic_runs
from lagledger.llm.prefix_trie import PrefixTrie, compute_end_digests
from lagledger.llm.search import quantize, find_top_k_neighbours
from lagledger.llm.subwords import SubwordModel
from lagledger.llm.token_counts import count_tokens
from lagledger.llm.toxicity import toxicity_score, train_toxicity_model
from lagledger.operators.ranking import rank_all

TOKEN_LIMIT = 2048
QUERY_ID_STEP = 100
NUM_FOLDS = 5
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the document retained from that group."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document belongs to the held-out test fold."""
    return crc32(doc_id.cast("string")) % NUM_FOLDS == 0


def fit_toxicity_model_with_holdout(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> SubwordModel:
    """Train a toxicity model on the ``labels`` table, excluding the held-out fold."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~is_held_out(col("doc_id"))
    )
    return train_toxicity_model(documents, train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    score = toxicity_score(
        spark, fit_toxicity_model_with_holdout(spark, documents, data_dir), col("text")
    )
    scored = documents.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    decoded = encode_documents(read_table(spark, data_dir, "documents"), decode=True)
    return decoded.select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT`` tokens."""
    counts = count_tokens(read_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in three or more documents, and return line counts and a digest of each remaining text."""
    deduplicated = drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten neighbours among all embeddings for each id that is a multiple of ``QUERY_ID_STEP``."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return find_top_k_neighbours(
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), vectors
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with 3-word shingle Jaccard similarity >= 90%."""
    return find_near_duplicate_components(
        read_table(spark, data_dir, "documents"), shingle_words=3, min_percent=90
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a mix of 1.5 times the corpus, capped at two epochs.

    ``SOURCE_WEIGHTS`` are assigned round-robin to the sources, sorted by name.
    """
    documents = read_table(spark, data_dir, "documents")
    sources = rank_all(
        documents.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight = lit(list(SOURCE_WEIGHTS))[
        ((col("rank") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    ]
    plan = plan_mix(
        documents,
        sources.select("source", weight.alias("weight")),
        MixConfig(budget=1.5, max_epochs=2),
    )
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
    )


def describe_trie(trie: PrefixTrie) -> DataFrame:
    """Return each prefix trie node with a digest of the conversations that end at it."""
    nodes = trie.nodes.drop("n_words").join(
        compute_end_digests(trie.ends), ["conv_id", "depth"], "left"
    )
    return nodes.withColumn("ends_sha256", coalesce("ends_sha256", sha2(lit(""), 256)))


def describe_runs(documents: DataFrame) -> DataFrame:
    """Return each document's periodic run count and longest run, with digests of its runs and collapsed text."""
    longest_run = get(F.filter("runs", lambda run: run["length"] == col("longest")), 0)
    run_lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    collapsed = collapse_periodic_runs(documents).withColumn(
        "longest", array_max("runs.length")
    )
    return collapsed.withColumn("run", longest_run).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "run.start",
        col("longest").alias("length"),
        "run.period",
        divide_truncated(1000 * col("longest"), col("run.period")).alias(
            "exponent_milli"
        ),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        sha2("text", 256).alias("collapsed_sha256"),
    )
