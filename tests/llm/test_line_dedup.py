"""Tests for line-level deduplication against a brute-force reference."""

import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from lagledger.llm import line_dedup, shared_parts
from lagledger.llm.line_dedup import drop_repeated_lines
from lagledger.llm.perfect_hash import PerfectHash
from lagledger.llm.queries import deduplicated_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql_definition,
    documents,
    random_prose,
)
from tests.support import executed_plan


def brute_force(rows) -> Counter:
    def normalize_line(line):
        return line.strip(" \t\n\v\f\r").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )

    doc_ids_by_line = defaultdict(list)
    for doc_id, text in rows:
        for line_key in set(map(normalize_line, (text or "").split("\n"))):
            doc_ids_by_line[line_key].append(-1 if doc_id is None else doc_id)
    keep_id_by_line = {
        line_key: max(ids)
        for line_key, ids in doc_ids_by_line.items()
        if len(line_key) >= 20 and len(ids) >= 3
    }
    result = Counter()
    for doc_id, text in rows:
        lines, doc_key = (text or "").split("\n"), -1 if doc_id is None else doc_id
        retained_lines = [
            line
            for line in lines
            if keep_id_by_line.get(normalize_line(line), doc_key) == doc_key
        ]
        result[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return result


@pytest.mark.parametrize("n_keys", [0, 1, 65, 20_000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    keys = np.random.default_rng(n_keys).integers(0, 2**64, (n_keys, 2), np.uint64)
    keys[: n_keys // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert perfect_hash.bits.nbytes * 8 <= 4 * n_keys + 512


@pytest.mark.parametrize("arrow_has_the_file_system", [True, False])
def test_edge_case_rows_match_brute_force_across_shards(
    spark, spread_out, monkeypatch, arrow_has_the_file_system
):
    monkeypatch.setattr(
        shared_parts, "_arrow_can_open", lambda uri: arrow_has_the_file_system
    )
    for name, value in {
        "ROWS_PER_REGION": 10,
        "MOST_REGIONS": 7,
        "CACHED_SHARDS": 2,
    }.items():
        monkeypatch.setattr(line_dedup, name, value)
    rng = random.Random(3)
    line_pool = [
        *(random_prose(seed, 2 + seed % 5) for seed in range(250)),
        "",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "x" * 70_000,
    ]
    formatters = [str, str.upper, " {}\r".format, "\xa0{}".format]
    texts = [
        "\n".join(
            rng.choice(formatters)(line)
            for line in rng.choices(line_pool + line_pool[-5:] * 3, k=9)
        )
        for _ in range(120)
    ]
    banner = "A banner that is on very many pages"
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                banner,
                *texts,
                *(f"{banner}\n{text}\n{banner}\n" for text in texts[:50]),
            ]
        )
    )
    rows += [
        rows[20],
        rows[-1],
        (20, texts[0]),
        (None, texts[1]),
        *[(None, "only in rows without an id")] * 3,
    ]
    deduped_rows = drop_repeated_lines(
        documents(spark, rows), keys_per_shard=16
    ).collect()
    assert Counter(tuple(row[:4]) for row in deduped_rows) == brute_force(rows)
    assert {(row.shard, row.digest, row.low) for row in deduped_rows} == {
        ("extra",) * 3
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "a line that is long but not repeated")]]
)
def test_keeps_all_lines_when_there_are_no_duplicates(spark, rows):
    deduped_rows = drop_repeated_lines(documents(spark, rows)).collect()
    assert Counter(tuple(row[:4]) for row in deduped_rows) == brute_force(rows)


def test_parquet_input_avoids_shuffle_and_preserves_conflicting_columns(
    spark, spread_out, tmp_path
):
    rows = [
        (n, f"{random_prose(n % 5, 9)}\n{random_prose(n + 9, 9)}") for n in range(40)
    ]
    extra_columns = ["row", "region", "_metadata", "a.`b"]
    documents(spark, rows).withColumns(
        dict.fromkeys(extra_columns, lit(7))
    ).write.parquet(str(tmp_path / "documents"))
    deduped_df = drop_repeated_lines(
        spark.read.parquet(str(tmp_path / "documents")).filter("doc_id > 0")
    )
    assert (
        not re.search("Exchange|Join", executed_plan(deduped_df))
        and str(tmp_path) in deduped_df.inputFiles()[0]
    )
    assert Counter(tuple(row[:4]) for row in deduped_df.collect()) == brute_force(
        rows[1:]
    )
    assert (deduped_df.columns[-4:], deduped_df.first()[-4:]) == (
        extra_columns,
        (7, 7, 7, 7),
    )


def test_job_matches_sql_definition(spark, data_dir):
    assert_matches_sql_definition(
        deduplicated_lines(spark, data_dir / "sf0.01"),
        "deduplicated_lines",
        data_dir / "sf0.01",
    )
