"""Small synthetic corpora and helpers for the tests."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from lagledger.definitions import load_sql_definition
from tests.support import assert_same_table

WORD_BPE = Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
BYTE_BPE = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"

FRAGMENTS = [
    *(
        "a",
        "the",
        "IT",
        "'s",
        "'ll",
        "'",
        "7",
        "2024",
        "!",
        "...",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
        "|>",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\v",
        "\x1c",
        "\x00",
        "\x85",
        "\xa0",
        " ",
        "​",
        "</w>",
        "İ",
        "ΟΔΟΣ",
    ),
    *("é", "́", "̣", "ᄀ", "ᅡ", "ᆨ", "ß", "漢字", "🙂", "\U0001e4d0"),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "".join(FRAGMENTS),
    " ".join(FRAGMENTS),
    "a" * 3001,
    "ab" * 900 + "." * 700,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "ids n_tokens digest size score count shard leaf high low kept group token component n_lines label".split()


def random_prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def random_fragment_text(
    seed: int, n_fragments: int, fragments: list[str] = FRAGMENTS
) -> str:
    return "".join(random.Random(seed).choices(fragments, k=n_fragments))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that collide with the operators' internal column names."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string")
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def assert_matches_sql_definition(
    actual_df: DataFrame, name: str, source_dir: Path, table: str = "documents"
) -> None:
    with duckdb.connect() as conn:
        conn.read_parquet(str(source_dir / f"{table}.parquet")).create_view(table)
        assert_same_table(
            actual_df, conn.sql(load_sql_definition(name)).to_arrow_table()
        )
