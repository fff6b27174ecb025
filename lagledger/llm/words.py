"""Tokenize and dictionary-encode texts, so that each distinct word is processed only once."""

from collections.abc import Callable, Sequence
from itertools import islice
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

Value = TypeVar("Value")

WORD_CACHE_SIZE = 450_000
# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Words(NamedTuple):
    """Dictionary-encoded texts. Text ``i`` consists of the words ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space, and tab through carriage return). Texts must not be null."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy()
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return Words(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def word_count(text: Column) -> Column:
    """Count words as :func:`split_words` defines them, using native Spark functions. Return 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list; several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


class WordCache(Generic[Value]):
    """Memoizes an expensive per-word function, computing all of a batch's cache misses in one call.

    When full, it evicts the most recently added half, since frequent words appear early. Long words are not cached.
    """

    LONGEST_KEPT = 32

    def __init__(
        self,
        compute: Callable[[list[str]], Sequence[Value]],
        capacity: int = WORD_CACHE_SIZE,
    ):
        self._compute = compute
        self._capacity = capacity
        self._known: dict[str, Value] = {}

    def __call__(self, distinct_words: pa.Array) -> list[Value]:
        if len(self._known) > self._capacity:
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        words = as_list(distinct_words)
        values = list(map(self._known.get, words))
        miss_indices = [index for index, value in enumerate(values) if value is None]
        for index, value in zip(
            miss_indices,
            self._compute([words[index] for index in miss_indices]),
            strict=True,
        ):
            values[index] = value
            if len(words[index]) <= self.LONGEST_KEPT:
                self._known[words[index]] = value
        return values
