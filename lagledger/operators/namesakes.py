"""Match user names regardless of case, accents or extra whitespace, like a lenient database collation."""

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    nullif,
    regexp_replace,
    struct,
    trim,
)

from lagledger.functions.text import full_name
from lagledger.operators.lookups import lookup
from lagledger.sinks.scratch import materialize


def name_key(name: Column) -> Column:
    """Return the normalized match key for a name, or null if the key would be empty.

    The name is decomposed (NFD), stripped of nonspacing marks and upper-cased with full Unicode case mapping, so the
    German sharp s matches ``ss``. Runs of ASCII whitespace collapse to one space, and the result is trimmed. Spark
    cannot decompose text and its collations use different equivalence rules, so the first steps run in Python.
    """

    def normalize(text: str) -> str:
        if text.isascii():
            return text.upper()
        decomposed = unicodedata.normalize("NFD", text)
        return "".join(
            char for char in decomposed if unicodedata.category(char) != "Mn"
        ).upper()

    @arrow_udf("string")
    def normalize_udf(names: pa.Array) -> pa.Array:
        encoded = pc.dictionary_encode(names)
        return pa.array(
            map(normalize, encoded.dictionary.to_pylist()), pa.string()
        ).take(encoded.indices)

    normalized = regexp_replace(
        normalize_udf(make_valid_utf8(name)), r"[\x20\x09-\x0D]+", " "
    )
    return nullif(trim(normalized), lit(""))


def with_name_match_groups(users: DataFrame) -> DataFrame:
    """Add ``accounts``, the number of users with the same normalized name, and ``first``, their lowest-id record.

    A user with a null or blank name forms a group of one. Rows for a common name are never collected into one task.
    """
    key = name_key(full_name(col("first_name"), col("last_name")))
    keyed_df = materialize(users.withColumn("name_key", key))
    user_record = struct("user_id", "first_name", "last_name")
    by_name = keyed_df.dropna(subset="name_key").groupBy("name_key")
    duplicates_df = by_name.agg(
        F.min(user_record).alias("first"), count("*").alias("accounts")
    ).filter(col("accounts") > 1)
    joined_df = lookup(keyed_df, materialize(duplicates_df), ["name_key"], "left").drop(
        "name_key"
    )
    return joined_df.withColumns(
        {
            "first": coalesce("first", user_record),
            "accounts": coalesce("accounts", lit(1)),
        }
    )


def with_canonical_name(users: DataFrame) -> DataFrame:
    """Replace each user's name with that of the lowest-id account with a matching name.

    Grouping by name then merges all variants and shows the same spelling regardless of which accounts were active.
    """
    return with_name_match_groups(users).select(
        "user_id", "first.first_name", "first.last_name"
    )
