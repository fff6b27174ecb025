"""Bloom-style pre-filtering, to avoid shuffling most of a large table when a join needs only some of its keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    count,
    lit,
    shiftright,
    xxhash64,
)

from lagledger.sinks.scratch import materialize

# Bitmap size in 64-bit words. This caps the broadcast row count regardless of the number of keys.
NUM_WORDS = 1 << 20


class Sieve:
    """A single-hash Bloom filter over a set of keys. It can return false positives, but never false negatives.

    With hundreds of millions of keys it saturates and matches every row, which affects performance but not
    correctness. Probe keys must have the same types as the keys it was built from. Null is a valid key.
    """

    def __init__(self, keys_df: DataFrame, *keys: Column | str):
        word_index, bit_mask = _place(keys)
        bitmap = keys_df.groupBy(word_index.alias("_sieve_word")).agg(
            bit_or(bit_mask).alias("_sieve_bits")
        )
        self._words = materialize(bitmap.repartition(1))

    @classmethod
    def of_repeats(cls, df: DataFrame, key: str) -> "Sieve":
        """Build a filter from the duplicate keys in ``df``. Only the keys are shuffled to find them."""
        return cls(
            df.groupBy(key).agg((count("*") > 1).alias("_repeats")).filter("_repeats"),
            key,
        )

    def passing(self, df: DataFrame, *keys: Column | str) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._join(df, keys, "left_semi")

    def stopped(self, df: DataFrame, *keys: Column | str) -> DataFrame:
        """Return the complement of ``passing``: rows whose key is definitely not in the filter."""
        return self._join(df, keys, "left_anti")

    def _join(
        self, df: DataFrame, keys: tuple[Column | str, ...], how: str
    ) -> DataFrame:
        word_index, bit_mask = _place(keys)
        is_set = (self._words["_sieve_word"] == word_index) & (
            self._words["_sieve_bits"].bitwiseAND(bit_mask) != 0
        )
        return df.join(broadcast(self._words), is_set, how)


def _place(keys: tuple[Column | str, ...]) -> tuple[Column, Column]:
    key_hash = xxhash64(*keys)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    return shiftright(key_hash, 6).bitwiseAND(NUM_WORDS - 1), bit_mask
