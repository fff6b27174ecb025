"""Pipeline from raw documents to packed training sequences: toxicity filter, line dedup, near dedup and packing.

Each stage takes a session, the previous stage's documents and the source table directory. All stages except the last
return documents and preserve every input column, regardless of its name. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from lagledger.files import TemporaryFolder
from lagledger.llm.batches import quoted
from lagledger.llm.jaccard import drop_near_duplicates
from lagledger.llm.line_dedup import drop_repeated_lines
from lagledger.llm.packing import pack_documents
from lagledger.llm.queries import read_table, fit_toxicity_model_with_holdout
from lagledger.llm.toxicity import drop_toxic
from lagledger.sinks.scratch import materialize, shared_folder, short_lived_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``.

    Rows are scored independently. Null or empty text scores like out-of-vocabulary text. If there are no labels, all
    rows are kept.
    """
    return drop_toxic(
        docs,
        fit_toxicity_model_with_holdout(
            spark, read_table(spark, sf_dir, "documents"), sf_dir
        ),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove frequently repeated lines, drop documents that become blank, and recompute ``n_chars``.

    Null text becomes empty, and documents that were already blank are kept. Duplicate rows count as separate documents.
    """
    # Nest the other columns in a struct to avoid name collisions with the columns that the operator adds.
    passthrough_cols = struct(
        *(quoted(name) for name in docs.columns if name != "text")
    )
    deduped_df = drop_repeated_lines(
        docs.select("doc_id", "text", passthrough_cols.alias("rest"))
    )
    filtered_df = deduped_df.filter(
        (col("n_dropped") == 0) | col("text").rlike(r"\S")
    ).select("text", "rest.*")
    return filtered_df.withColumn("n_chars", length("text").cast("long")).select(
        *map(quoted, docs.columns)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate clusters of documents connected by at least 80% Jaccard similarity on five-word shingles.

    Each cluster keeps one copy of the document with the smallest id. Rows with blank text or a null id are all kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their token ids into sequences of length 4096.

    Every row is packed, including duplicates and rows with a null id. Null or empty text produces only the end token.
    """
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized in the shared folder. The stage's temporary tables and the previous stage's
    output are then deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for _, stage in STAGES:
        stage_dir = TemporaryFolder(shared_folder(spark))
        with short_lived_tables(spark):
            docs = materialize(stage(spark, docs, sf_dir), stage_dir)
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs
