"""Load a BPE tokenizer file for batch encoding and decoding in Spark tasks.

Token ids are serialized as little-endian uint32 bytes, the format that training code memory-maps:
``numpy.frombuffer(ids, "<u4")``.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import filterfalse, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lagledger.llm.arrays import lengths_to_offsets
from lagledger.llm.words import WordCache, as_list, split_words

TokenizerFile = str | os.PathLike | None

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize
DEFAULT_TOKENIZER = "word_bpe_49k.json"
WORDS_PER_CALL = 500

# Pre-tokenizer regex as it appears in tokenizer JSON: contractions, letter runs, single digits and other non-space runs.
_LETTER_RUNS_PATTERN = json.dumps(
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
)


def broadcast_tokenizer(spark: SparkSession, file: TokenizerFile = None) -> Broadcast:
    """Load a ``tokenizers`` JSON file and broadcast it as a string, with truncation and padding disabled.

    Defaults to ``DEFAULT_TOKENIZER`` in the ``TOKENIZER_DIR`` directory. Executors do not need access to the file.
    """
    tokenizer = Tokenizer.from_file(
        os.fspath(file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    if type(tokenizer.model).__name__ != "BPE" or tokenizer.model.dropout:
        raise ValueError("the tokenizer must be a BPE model without dropout")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return spark.sparkContext.broadcast(tokenizer.to_str())


def ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Return whether a tokenizer marks word ends and drops whitespace, so words can be encoded independently."""
    has_end_of_word_suffix = bool(tokenizer.model.end_of_word_suffix)
    has_multiword_token = any(
        len(token.content.split()) != 1
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        has_end_of_word_suffix
        and not has_multiword_token
        and not tokenizer.encode(" \t\n\v\f\r", add_special_tokens=False).ids
    )


def supports_prose_normalization(tokenizer: Tokenizer) -> bool:
    """Return whether :func:`normalize_prose` preserves the token ids this tokenizer produces."""
    lowercases = (
        tokenizer.normalizer is not None
        and tokenizer.normalizer.normalize_str("A") == "a"
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    affects_added_tokens = any(
        re.search("^[A-Za-z]|[.,]", token.content) for token in added_tokens
    )
    return (
        ignores_whitespace(tokenizer)
        and lowercases
        and not affects_added_tokens
        and _LETTER_RUNS_PATTERN in tokenizer.to_str()
    )


def normalize_prose(texts: pa.StringArray) -> pa.StringArray:
    """Normalize `` Word.`` to `` word .``, which greatly reduces the number of distinct words to encode in prose.

    Only ASCII letters are affected. A capital is lowercased only before another ASCII character, which rules out a
    combining accent.
    """
    offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].copy()
    upper_positions = np.flatnonzero(data[1:-1] - ord("A") < 26) + 1
    data[
        upper_positions[
            np.isin(data[upper_positions - 1], list(b" \n"))
            & (data[upper_positions + 1] < 128)
        ]
    ] += ord("a") - ord("A")
    punct_positions = (
        np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    )
    punct_positions = punct_positions[data[punct_positions - 1] - ord("a") < 26]
    offsets = offsets - offsets[0]
    offsets = (offsets + np.searchsorted(punct_positions, offsets)).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(texts),
        *map(pa.py_buffer, (offsets, np.insert(data, punct_positions, ord(" "))))
    )


class TokenizerCodec:
    """Batch encoder and decoder that matches the ``tokenizers`` library, without adding or skipping special tokens."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._word_ids = (
            WordCache(self._encode_words)
            if ignores_whitespace(self._tokenizer)
            else None
        )
        self._respells = supports_prose_normalization(self._tokenizer)

    @cached_property
    def longest_added_token(self) -> int:
        """Length of the longest added token in UTF-8 bytes."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return max((len(token.content.encode()) for token in added_tokens), default=0)

    def encode_one(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token ids, serialized as bytes."""
        if self._word_ids is None:
            return pa.array(
                [self.encode_one(text).tobytes() for text in as_list(texts)],
                pa.binary(),
            )
        words = split_words(
            normalize_prose(texts.cast(pa.string())) if self._respells else texts
        )
        ids = pa.array(self._word_ids(words.distinct), pa.binary()).take(words.codes)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words in batches and split the token ids by word. Alphabetic words use a fast path."""
        alpha_ids = _encode_in_batches(
            self._encode_letters, list(filter(str.isalpha, words))
        )
        non_alpha_ids = _encode_in_batches(
            self._encode_any, list(filterfalse(str.isalpha, words))
        )
        return [next(alpha_ids if word.isalpha() else non_alpha_ids) for word in words]

    def _encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Every word has at least one end-of-word token, so if the counts match, those tokens mark the word boundaries.
        ids = self.encode_one(" ".join(words))
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            (ids, end_offsets)
            if len(end_offsets) == len(words)
            else self._encode_any(words)
        )

    def _encode_any(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE), np.searchsorted(
            encoding.word_ids, np.arange(len(words)), "right"
        )

    @cached_property
    def _ends_word(self) -> np.ndarray:
        is_word_end = pc.ends_with(
            self._tokens, self._tokenizer.model.end_of_word_suffix
        )
        return is_word_end.fill_null(False).to_numpy(zero_copy_only=False)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each row of token ids to text."""
        rows = as_list(ids)
        if self._tokenizer.decoder is not None:
            id_lists = (np.frombuffer(row, ID_TYPE).tolist() for row in rows)
            return pa.array(
                [
                    self._tokenizer.decode(row, skip_special_tokens=False)
                    for row in id_lists
                ],
                pa.string(),
            )
        # Without a decoder, the library joins tokens with spaces and skips unknown ids.
        flat_ids = np.minimum(
            np.frombuffer(b"".join(rows), ID_TYPE), len(self._tokens) - 1
        )
        tokens = self._tokens.take(flat_ids)
        offsets = lengths_to_offsets(pc.binary_length(ids).to_numpy() // ID_BYTES)
        offsets -= np.searchsorted(
            pc.indices_nonzero(tokens.is_null()).to_numpy(), offsets
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.drop_null()), " "
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        """Tokens indexed by id, with a trailing null sentinel for out-of-range ids."""
        max_id = max(self._tokenizer.get_vocab().values())
        return pa.array(
            map(self._tokenizer.id_to_token, range(max_id + 2)), pa.string()
        )


def _encode_in_batches(
    encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], words: list[str]
) -> Iterator[bytes]:
    """Yield each word's token ids as bytes. ``encode`` returns a batch's token ids and each word's end offset."""
    for batch_start in range(0, len(words), WORDS_PER_CALL):
        ids, end_offsets = encode(words[batch_start : batch_start + WORDS_PER_CALL])
        packed_ids = ids.tobytes()
        yield from [
            packed_ids[start:end]
            for start, end in pairwise([0, *(end_offsets * ID_BYTES).tolist()])
        ]
