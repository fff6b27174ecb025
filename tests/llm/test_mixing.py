"""Tests for source mixing against iterative budget redistribution and per-source systematic sampling."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, xxhash64

from lagledger.llm.mixing import (
    PARTS_PER_COPY,
    MixConfig,
    mix_documents,
    plan_mix,
    compute_source_targets,
)
from lagledger.llm.queries import mixed_sources, read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, random_prose
from tests.support import executed_plan, sorted_tuples

WEIGHTS = {
    "web": 1,
    "books": 5,
    None: 2,
    "": 0.5,
    "blank": 3,
    "absent": 9,
    "banned": -1,
}
RECIPE = MixConfig(budget=1.1, max_epochs=2, seed=3)


def reference_targets(sizes: dict, weights: dict, config: MixConfig) -> dict:
    targets, remaining_budget = dict.fromkeys(sizes, 0.0), config.budget * sum(
        sizes.values()
    )
    uncapped = {source for source in sizes if weights.get(source, 0) > 0}
    while uncapped:
        targets |= {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        over_cap = {
            source
            for source in uncapped
            if targets[source] > config.max_epochs * sizes[source]
        }
        if not over_cap:
            break
        targets |= {source: config.max_epochs * sizes[source] for source in over_cap}
        uncapped, remaining_budget = uncapped - over_cap, remaining_budget - sum(
            map(targets.get, over_cap)
        )
    return targets


def make_corpus_rows() -> list[tuple]:
    rng = random.Random(4)
    sources = rng.choices(
        ["web", "books", None, "", "banned", "unlisted"], [12, 1, 6, 3, 1, 1], k=400
    )
    rows = [
        (n, source, random_prose(n, int(5 * rng.paretovariate(1.5))))
        for n, source in enumerate(sources)
    ]
    rows += [(500 + n, "web", text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (600, "blank", " "),
        (None, "web", "a b"),
    ]
    return rows + [(700, "web", "the same row")] * 200


def make_corpus_df(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    extra_columns = (
        "size",
        "copies",
        "target",
        "key",
        "content",
        "row",
        "number",
        "weight",
        "a.`b",
    )
    return df.withColumns({name: lit("extra") for name in extra_columns})


@pytest.mark.parametrize("budget", [0, 0.3, 1.5, 1.9, 5])
def test_targets_match_iterative_redistribution(spark, spread_out, budget):
    rng, config = random.Random(1), MixConfig(budget)
    sizes = {f"s{n}": rng.choice([0, 10, 10, rng.randrange(10**6)]) for n in range(60)}
    weights = {source: rng.choice([0, 0.25, 1, 5]) for source in sizes}
    targets_df = compute_source_targets(
        spark.createDataFrame(sizes.items(), "source string, source_size long"),
        weights,
        config,
    )
    assert {row.source: row.target for row in targets_df.collect()} == pytest.approx(
        reference_targets(sizes, weights, config)
    )


def test_copy_counts_match_systematic_sampling(spark, spread_out):
    rows = make_corpus_rows()
    hash_columns = {
        "place": xxhash64(lit(RECIPE.seed), "doc_id"),
        "offset": xxhash64(lit(RECIPE.seed), "source"),
    }
    plan_rows = (
        plan_mix(make_corpus_df(spark, rows), WEIGHTS, RECIPE)
        .withColumns(hash_columns)
        .collect()
    )
    expected_sizes = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, source, text in rows
    ]
    assert Counter(tuple(row[:3]) for row in plan_rows) == Counter(expected_sizes)

    rows_by_source = defaultdict(list)
    for row in sorted(plan_rows, key=lambda row: (row.size, row.place)):
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes, WEIGHTS, RECIPE).items():
        source_rows, expected_copies = rows_by_source[source], Counter()
        position = source_rows[0].offset % PARTS_PER_COPY / PARTS_PER_COPY
        for row in source_rows:
            start = position
            position = position + (target / sizes[source] if row.size else 0)
            expected_copies[row.doc_id, int(position) - int(start)] += 1
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
        assert (
            Counter((row.doc_id, row.copies) for row in source_rows) == expected_copies
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= source_rows[-1].size
        )


def test_plan_depends_on_seed_not_partitioning_and_uses_no_python_udfs(spark):
    rows = make_corpus_rows()
    plan_df = plan_mix(make_corpus_df(spark, rows), WEIGHTS, RECIPE)
    assert sorted_tuples(
        plan_mix(make_corpus_df(spark, rows[::-1]).repartition(3), WEIGHTS, RECIPE)
    ) == sorted_tuples(plan_df)
    assert sorted_tuples(
        plan_mix(make_corpus_df(spark, rows), WEIGHTS, RECIPE._replace(seed=4))
    ) != sorted_tuples(plan_df)
    assert not any(
        keyword in executed_plan(plan_df)
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )


def test_mix_replicates_complete_rows_by_planned_copy_count(spark):
    df = make_corpus_df(
        spark, [*make_corpus_rows(), (800, "books", random_prose(0, 200_000))]
    )
    mixed_df = mix_documents(df, WEIGHTS, RECIPE)
    plan_rows = plan_mix(df, WEIGHTS, RECIPE).collect()
    assert mixed_df.dtypes == df.dtypes and set(mixed_df.collect()) <= set(df.collect())
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )


def test_empty_input_or_weights_return_no_rows(spark):
    assert plan_mix(make_corpus_df(spark, []), WEIGHTS).count() == 0
    assert mix_documents(make_corpus_df(spark, [(1, "web", "a")]), {}).count() == 0


def test_job_meets_targets_within_tolerance_on_sample_data(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    rows = (
        mixed_sources(spark, sample_dir)
        .join(read_table(spark, sample_dir, "documents"), "doc_id", "full")
        .collect()
    )
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        assert row.size == len(row.text.encode().split()) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = reference_targets(sizes, weights, MixConfig(1.5, 2))
    assert all(
        (row.source_size, row.target)
        == (sizes[row.source], pytest.approx(targets[row.source]))
        for row in rows
    )
    assert all(
        abs(sampled_sizes[source] - target) < max_doc_sizes[source]
        for source, target in targets.items()
    )
