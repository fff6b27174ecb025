"""Detect periodic runs in text, such as the repetition loops found in model-generated output.

Comparing a text with itself shifted by a *lag* gives one diagonal of its word equality matrix. A span has period q if
and only if the diagonal at lag q matches throughout. The words are scanned in a single pass, tracking only the
diagonals that currently match. Each earlier occurrence of a word extends the match at its lag; a diagonal without
such an occurrence ends there, and is emitted immediately if it is long enough.

Most diagonals match by chance for a word or two, and tracking them all would take quadratic time. A run's diagonal
matches for at least three periods, so each lag is checked only once every one or two periods, and becomes active if
it has matched for a full period by then. This misses no runs and keeps at most a logarithmic number of diagonals
active, even when the text is a single repeated word.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lagledger.llm.arrays import lengths_to_offsets, row_sums, rows_of
from lagledger.llm.batches import Batches, map_batches, steps, select_sanitized_texts
from lagledger.llm.words import split_words

_RESULT_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"


class PeriodicRun(NamedTuple):
    """A span of ``length`` words, beginning at word index ``start``, whose smallest period is ``period``."""

    start: int
    length: int
    period: int


def collapse_periodic_runs(
    documents: DataFrame, *, min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Find all periodic runs of words in each document's full text and collapse each run to its first period.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span of at least
    ``min_words`` words and at least ``min_repeats`` repetitions of its smallest period. Runs may overlap or be nested.

    Returns one row per input row: ``doc_id``, ``n_words``, ``runs`` sorted by ``start`` and then ``period``, and
    ``text``: the words left after removing all but the first period of each run, joined by single spaces. Null or
    blank text has no words and yields an empty string. Duplicate rows and null ids are processed normally, extra
    columns are ignored, and empty input returns no rows. No shuffle is required.
    """
    if min_words < 1 or min_repeats < 4:
        raise ValueError("min_words must be positive, and min_repeats at least 4")

    def collapse_batches(batches: Batches) -> Batches:
        runs_type = pa.list_(
            pa.struct([(name, pa.int64()) for name in PeriodicRun._fields])
        )
        for batch in steps(batches):
            words = split_words(batch["text"])
            keep_mask = np.ones(len(words.codes), bool)
            runs = []
            for codes, doc_mask in zip(
                rows_of(words.codes, words.offsets), rows_of(keep_mask, words.offsets)
            ):
                runs.append(sorted(find_runs(codes, min_words, min_repeats)))
                for start, length, period in runs[-1]:
                    doc_mask[start + period : start + length] = False
            offsets = lengths_to_offsets(row_sums(keep_mask, words.offsets))
            retained_words = pa.ListArray.from_arrays(
                offsets, words.distinct.take(words.codes[keep_mask])
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(words.offsets).astype(np.int64),
                    "runs": pa.array(runs, runs_type),
                    "text": pc.binary_join(retained_words, " "),
                }
            )

    return map_batches(
        select_sanitized_texts(documents), collapse_batches, _RESULT_SCHEMA
    )


def find_runs(
    codes: np.ndarray, min_words: int = 6, min_repeats: int = 4
) -> Iterator[PeriodicRun]:
    """Yield the runs in a sequence of dictionary-encoded words, each as soon as the word after it is read."""
    words = codes.tolist()
    code_bytes = codes.tobytes()
    itemsize = codes.itemsize
    view = memoryview(code_bytes)
    # Each word's latest occurrence, each occurrence's predecessor, and the match length of each active lag.
    last_occurrence: dict[int, int] = {}
    previous_occurrence: list[int] = []
    active_lags: dict[int, int] = {}

    def close_runs(lags: Sequence[int], end: int) -> Iterator[PeriodicRun]:
        for lag in lags:
            length = lag + active_lags.pop(lag)
            if length >= max(min_words, min_repeats * lag):
                yield PeriodicRun(end - length, length, lag)

    def matches_full_period(lag: int, end: int) -> bool:
        last_period = view[(end - lag) * itemsize : end * itemsize]
        return end >= 2 * lag and code_bytes.startswith(
            last_period, (end - 2 * lag) * itemsize
        )

    for position, word in enumerate(words):
        occurrence = last_occurrence.get(word, -1)
        previous_occurrence.append(occurrence)
        last_occurrence[word] = position
        if active_lags:
            yield from close_runs(
                [lag for lag in active_lags if words[position - lag] != word], position
            )
            for lag in active_lags:
                active_lags[lag] += 1

        # Only check lags below the largest power of two that divides the number of words read.
        end = position + 1
        while occurrence >= 0 and (lag := position - occurrence) < end & -end:
            if (
                lag not in active_lags
                and not _repeats_shorter_period(lag, active_lags)
                and matches_full_period(lag, end)
            ):
                active_lags[lag] = _match_length(words, lag, end)
            occurrence = previous_occurrence[occurrence]
    yield from close_runs(list(active_lags), len(words))


def _repeats_shorter_period(lag: int, active_lags: dict[int, int]) -> bool:
    """Return whether a shorter lag has matched for ``lag`` words, making ``lag`` non-minimal (Fine and Wilf, 1965)."""
    return any(
        shorter_lag < lag <= match_length
        for shorter_lag, match_length in active_lags.items()
    )


def _match_length(words: list[int], lag: int, end: int) -> int:
    """Return the length of the match at ``lag`` that ends at ``end``, assuming it spans at least one period."""
    start = end - lag
    while start > lag and words[start - 1] == words[start - 1 - lag]:
        start -= 1
    return end - start
