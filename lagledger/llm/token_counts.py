"""Token counting with vectorized BPE merges.

The pre-tokens of a batch are concatenated into one NumPy array of symbols. Each pass merges the lowest-ranked pair of
every pre-token at once and drops pre-tokens with no mergeable pair. A pre-token's final length is its token count.
"""

import json
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lagledger.llm.arrays import lengths_to_offsets, row_sums
from lagledger.llm.batches import (
    Batches,
    map_batches,
    steps,
    select_sanitized_texts,
    worker_state,
)
from lagledger.llm.vocabulary import (
    TokenizerFile,
    ignores_whitespace,
    broadcast_tokenizer,
)
from lagledger.llm.words import WordCache, as_list, split_words

_UNSUPPORTED_MODEL_OPTIONS = (
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def count_tokens(documents: DataFrame, tokenizer: TokenizerFile = None) -> DataFrame:
    """Count the tokens in each text, matching the ``tokenizers`` library with ``add_special_tokens=False``.

    Returns ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every input row, including duplicates and null ids,
    without a shuffle. Null or empty text has 0 tokens. A special token in the text counts as 1. Empty input returns
    no rows.

    A pre-token needs one pass per distinct merge, so an unbroken run of a million varied letters is slow.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer)
    _check_supported(json.loads(tokenizer_broadcast.value))

    def count_partition_tokens(batches: Batches) -> Batches:
        counter = worker_state(TokenCounter, tokenizer_broadcast.value)
        for batch in steps(batches):
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": n_bytes,
                    "n_tokens": counter(batch["text"]),
                }
            )

    return map_batches(
        select_sanitized_texts(documents),
        count_partition_tokens,
        "doc_id long, n_bytes long, n_tokens long",
        keeps_state=True,
    )


class MergeTable:
    """BPE merge rules, built from ``(left, right, merged)`` symbol rows ordered by rank."""

    def __init__(self, merges: np.ndarray):
        self._pairs = pd.Index(merges[:, 0] << 32 | merges[:, 1])
        self._merged = merges[:, 2]
        self._unranked = len(merges)

    def surviving(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the length of each sequence after all merges. ``symbols`` holds the concatenated sequences."""
        counts = lengths.copy()
        active = np.flatnonzero(lengths)
        symbols = symbols.astype(np.int64)
        lengths = lengths[active]
        ranks = self._ranks_at(symbols, np.arange(len(symbols)))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = self._unranked
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks < self._unranked
            keep_mask = np.repeat(can_merge, lengths)
            merge_positions = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )

            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            keep_mask[merge_positions + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active = active[can_merge]
            lengths = (lengths - np.diff(np.searchsorted(merge_positions, offsets)))[
                can_merge
            ]
            counts[active] = lengths

            # Only the pairs on either side of a merged symbol need their ranks recomputed.
            new_positions = np.cumsum(keep_mask)[merge_positions] - 1
            stale_positions = np.concatenate(
                [new_positions[new_positions > 0] - 1, new_positions]
            )
            ranks[stale_positions] = self._ranks_at(symbols, stale_positions)
        return counts

    def _ranks_at(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(
            symbols[positions] << 32 | symbols.take(positions + 1, mode="clip")
        )
        return np.where(ranks < 0, self._unranked, ranks).astype(np.int32)


def _drop_overlapping_pairs(starts: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in ``aaa``, by keeping every other pair starting from the left."""
    is_run_start = np.diff(starts, prepend=-2) > 1
    run_start = np.maximum.accumulate(np.where(is_run_start, starts, 0))
    return starts[(starts - run_start) % 2 == 0]


class TokenCounter:
    """Counts tokens using the tokenizer's own normalizer and pre-tokenizer."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")

        model = config["model"]
        vocab = model["vocab"]
        merges = [
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in model["merges"]
        ]
        self._merges = MergeTable(np.array(merges, np.int64).reshape(-1, 3))
        self._inner_symbols = _build_symbol_lookup(vocab, "")
        self._final_symbols = _build_symbol_lookup(
            vocab, model["end_of_word_suffix"] or ""
        )
        can_cache_words = ignores_whitespace(tokenizer)
        self._word_counts = (
            WordCache(lambda words: self._count(words).tolist())
            if can_cache_words
            else None
        )

    def __call__(self, texts: pa.Array) -> np.ndarray:
        if self._word_counts is None:
            return self._count(as_list(texts))
        words = split_words(texts)
        return row_sums(
            np.array(self._word_counts(words.distinct), np.int64)[words.codes],
            words.offsets,
        )

    def _count(self, texts: list[str]) -> np.ndarray:
        pre_tokens = []
        offsets = [0]
        added_token_counts = []
        for text in texts:
            parts = self._added.split(text)
            for part in parts:
                part = (
                    self._normalizer.normalize_str(part)
                    if self._normalizer is not None
                    else part
                )
                pre_tokens += [
                    pre_token
                    for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(part)
                ]
            offsets.append(len(pre_tokens))
            added_token_counts.append(len(parts) - 1)
        dict_encoded = pa.array(pre_tokens, pa.large_string()).dictionary_encode()
        counts = self._merges.surviving(
            *self._first_symbols(as_list(dict_encoded.dictionary))
        )
        return row_sums(
            counts[dict_encoded.indices.to_numpy()], np.array(offsets)
        ) + np.array(added_token_counts, np.int64)

    def _first_symbols(self, pre_tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return one initial symbol per character and the symbol count per pre-token, skipping unknown characters."""
        offsets = lengths_to_offsets(np.fromiter(map(len, pre_tokens), np.int64))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        symbols = self._inner_symbols.take(code_points, mode="clip")
        symbols[offsets[1:] - 1] = self._final_symbols.take(
            code_points[offsets[1:] - 1], mode="clip"
        )
        return symbols[symbols >= 0], row_sums(symbols >= 0, offsets)


def _build_symbol_lookup(vocab: dict[str, int], suffix: str) -> np.ndarray:
    """Map each code point to the id of its character plus ``suffix``, or -1. The last entry covers larger code points."""
    ids_by_code_point = {
        ord(token[0]): symbol
        for token, symbol in vocab.items()
        if token and token[1:] == suffix
    }
    table = np.full(max(ids_by_code_point, default=0) + 2, -1)
    table[list(ids_by_code_point)] = list(ids_by_code_point.values())
    return table


def _check_supported(config: dict) -> None:
    token_options = (
        *_UNSUPPORTED_TOKEN_OPTIONS,
        *(["normalized"] if config["normalizer"] else []),
    )
    unsupported = [
        option for option in _UNSUPPORTED_MODEL_OPTIONS if config["model"].get(option)
    ]
    unsupported += [
        option
        for option in token_options
        if any(token[option] for token in config["added_tokens"])
    ]
    if unsupported or not config["pre_tokenizer"]:
        raise ValueError(
            f"cannot count tokens for a tokenizer with {', '.join(unsupported) or 'no pre-tokenizer'}"
        )
