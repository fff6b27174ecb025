"""Tests for periodic run detection against a brute-force search over all periods."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lagledger.llm.periodic_runs import collapse_periodic_runs, find_runs
from lagledger.llm.queries import describe_runs
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_prose


def brute_force(
    words: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Find runs with a full scan for every period, reporting each span only with its smallest period."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        spans = np.flatnonzero(
            np.diff(np.r_[False, codes[period:] == codes[:-period], False])
        ).reshape(-1, 2)
        lengths = spans[:, 1] - spans[:, 0] + period
        for start, end in spans[
            lengths >= max(min_words, min_repeats * period)
        ].tolist():
            periods.setdefault((start, end - start + period), period)
    return sorted(
        ((start, length, period) for (start, length), period in periods.items()),
        key=lambda run: run[::2],
    )


def expected_summary(doc_id: int | None, words: list[bytes]) -> tuple:
    runs = brute_force(words)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed_text = b" ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    longest_run = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    run_stats = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2]) if runs else (None,) * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ).encode()
    return (
        doc_id,
        len(runs),
        *run_stats,
        sha256(serialized_runs).hexdigest(),
        sha256(collapsed_text).hexdigest(),
    )


def found(words: list[int], *thresholds: int) -> list[tuple[int, int, int]]:
    return sorted(find_runs(np.array(words, np.int32), *thresholds))


def generate_nested_repeats(rng: random.Random, depth: int) -> list[int]:
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 3))
    pattern = generate_nested_repeats(rng, depth - 1)
    length = rng.randint(len(pattern), 6 * len(pattern))
    return (
        generate_nested_repeats(rng, 0)
        + (pattern * 6)[:length]
        + generate_nested_repeats(rng, rng.randrange(depth))
    )


def test_all_short_binary_sequences_match_brute_force():
    for words in map(list, product((0, 1), repeat=13)):
        assert found(words, 1) == brute_force(words, 1)


@settings(max_examples=400, deadline=None)
@given(st.integers(), st.integers(1, 4), st.integers(1, 12), st.integers(4, 6))
def test_nested_and_overlapping_repeats_match_brute_force(
    seed, depth, min_words, min_repeats
):
    words = generate_nested_repeats(random.Random(seed), depth)
    assert found(words, min_words, min_repeats) == brute_force(
        words, min_words, min_repeats
    )


@pytest.mark.parametrize("period", [2, 3, 4, 7, 8, 9, 16, 31])
def test_finds_run_of_exactly_four_periods_at_any_offset(period):
    for start in range(4 * period):
        words = [*range(100, 100 + start), *list(range(period)) * 4]
        assert (found(words), found(words[:-1])) == ([(start, 4 * period, period)], [])


def test_runs_are_ordered_by_end_position():
    runs = list(find_runs(np.array(([1] * 6 + [2]) * 4, np.int32)))
    assert runs == [(0, 6, 1), (7, 6, 1), (14, 6, 1), (21, 6, 1), (0, 28, 7)]


def test_long_repetitive_texts_avoid_quadratic_runtime():
    assert found([7] * 300_000) == [(0, 300_000, 1)]
    pattern = [key for key, _ in groupby(random.Random(1).choices(range(50), k=60_000))]
    assert found([99, *pattern] * 5) == [(0, 5 * len(pattern) + 5, len(pattern) + 1)]


def test_collapses_run_to_first_period(spark):
    (row,) = collapse_periodic_runs(
        documents(spark, [(1, " so\ton and\non and on and on and on and On ")])
    ).collect()
    assert tuple(row) == (1, 12, [(1, 10, 2)], "so on and On")


def test_edge_case_rows_match_brute_force(spark, spread_out):
    rng = random.Random(2)
    repetitive_texts = [
        " ".join("aé漢"[code] for code in generate_nested_repeats(rng, 3))
        for _ in range(40)
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *repetitive_texts,
                "x\xa0x " * 6,
                "a " * 6 + "b " * 6,
                f"{random_prose(1, 3000)}\n" * 5,
            ]
        )
    )
    rows += [rows[10], (None, repetitive_texts[0]), (None, None)]
    expected = Counter(
        expected_summary(doc_id, (text or "").encode().split()) for doc_id, text in rows
    )
    assert (
        Counter(map(tuple, describe_runs(documents(spark, rows)).collect())) == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert describe_runs(documents(spark, [])).count() == 0
