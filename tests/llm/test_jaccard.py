"""Tests for the grouped prefix-filter join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pytest

from lagledger.llm import jaccard, regions, shingle_counts
from lagledger.llm.jaccard import drop_near_duplicates, find_near_duplicate_components
from lagledger.llm.queries import read_table, shingle_components
from lagledger.llm.shingle_counts import RegionCounts
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_prose


def brute_force(rows, width: int, percent: int) -> Counter:
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[n : n + width])
                for n in range(max(len(words) - width + 1, 1))
                if words
            }
        )
    labels = list(range(len(rows)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and labels[a] != labels[b]
            and 100 * min(len(left), len(right)) >= percent * max(len(left), len(right))
        ):
            if 100 * len(left & right) >= percent * len(left | right):
                labels = [
                    labels[a] if label == labels[b] else label for label in labels
                ]
    member_ids = [
        [
            doc_id
            for (doc_id, _), other in zip(rows, labels)
            if other == label and doc_id is not None
        ]
        for label in labels
    ]
    return Counter(
        (doc_id, len(shingles), min(ids, default=None))
        for (doc_id, _), shingles, ids in zip(rows, shingle_sets, member_ids)
    )


def make_near_duplicate_rows() -> list[tuple]:
    """Generate texts by successive random edits, so many pairs fall just above or below any similarity threshold."""
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        "",
        "one two",
        "ONE\ttwo ",
        "two one",
        "É",
        "é",
        random_prose(99, 30_000),
    ]
    texts.append(f"{texts[-1]} and a little more")
    for seed, (n_words, n_copies) in enumerate(
        [(12, 20), (40, 60), (90, 150), (200, 5), (300, 3)]
    ):
        variants = [random_prose(seed, n_words).split()]
        for _ in range(n_copies):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 3)):
                index = rng.choice([0, len(words) - 1, rng.randrange(len(words))])
                words[index : index + rng.randint(0, 1)] = random_prose(
                    rng.randrange(40), rng.randint(0, 2)
                ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    rows = list(enumerate(texts, -3))
    return [
        *rows,
        *rows[:4],
        (rows[9][0], texts[30]),
        (None, texts[40]),
        (None, "alone and unnamed"),
        (None, None),
    ]


@pytest.mark.parametrize(
    ("width", "percent", "flat_order"), [(3, 90, False), (5, 80, False), (3, 90, True)]
)
def test_components_match_brute_force(
    spark, spread_out, monkeypatch, width, percent, flat_order
):
    for name, value in {
        "CROWD": 8,
        "TILE_GROUPS": 16,
        "MEMBERS_PER_PART": 4,
        "SHINGLES_PER_LOT": 20_000,
    }.items():
        monkeypatch.setattr(jaccard, name, value)
    monkeypatch.setattr(regions, "REGION_BYTES", 4000)
    monkeypatch.setattr(shingle_counts, "BYTES_PER_STRIPE", 20_000)
    if flat_order:
        # Results must be correct for any shingle ordering. Without frequencies, many distinct sets share a prefix.
        uniform_counts = RegionCounts(
            np.arange(3, dtype=np.uint64), np.array([99, 99, 0], np.uint8), shift=63
        )
        monkeypatch.setattr(
            jaccard,
            "ShingleCounts",
            lambda *_: SimpleNamespace(fetch=lambda region: uniform_counts),
        )
    rows = make_near_duplicate_rows()
    components_df = find_near_duplicate_components(
        documents(spark, rows), shingle_words=width, min_percent=percent
    )
    assert Counter(map(tuple, components_df.collect())) == brute_force(
        rows, width, percent
    )


def test_keeps_one_document_per_component_with_inclusive_threshold(spark):
    words = [f"w{i}" for i in range(10)]
    rows = [(3, " ".join(words)), (2, " ".join(words[:8])), (1, " ".join(words[3:]))]
    rows += [(4, None), (5, ""), (6, "twice"), (6, "twice"), (None, "twice")]
    df = documents(spark, rows)
    deduped_df = drop_near_duplicates(df, shingle_words=1, min_percent=80)
    assert deduped_df.columns == df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 2, 4, 5, 6, None]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_components(documents(spark, [])).count() == 0


def test_job_matches_brute_force_on_sample_data(spark, data_dir):
    rows = (
        read_table(spark, data_dir / "sf0.01", "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert Counter(
        map(tuple, shingle_components(spark, data_dir / "sf0.01").collect())
    ) == brute_force(rows, 3, 90)
