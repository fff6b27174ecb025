"""Tests for the corpus pipeline stages using injected cases. The toxic term is invented for these tests."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

from corpus_pipeline import STAGES, run
from lagledger.sinks.scratch import materialize, shared_folder
from tests.llm.corpora import documents, random_prose

BANNER = "This banner stands on top of many pages"
CLEAN_DOCS = [(n, random_prose(n, 80)) for n in range(100)]
TOXIC_DOCS = [(n, f"{random_prose(n, 80)} grumblewort") for n in range(100, 140)]
INJECTED_DOCS = [
    *((n, f"{BANNER}\n{random_prose(n, 80)}") for n in (200, 201, 202)),
    *((n, random_prose(210, 80)) for n in (210, 211, 212)),
    (220, f"{CLEAN_DOCS[5][1]} and more"),
    *[
        (230, None),
        (231, ""),
        (232, "twice"),
        (232, "twice"),
        (None, "no id"),
        (240, random_prose(240, 20_000)),
    ],
]


def write_tables(spark, output_dir, rows):
    docs_df = documents(spark, rows).withColumns(
        {"lang": lit(None).cast("string"), "n_chars": lit(0).cast("long")}
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(["a.`b", "rest", "row", "place", "_metadata"], lit("extra"))
    )
    docs_df.write.parquet(str(output_dir / "documents.parquet"))
    labels_df = docs_df.filter("doc_id < 135").select(
        "doc_id", (col("doc_id") >= 100).cast("int").alias("toxic")
    )
    labels_df.write.parquet(str(output_dir / "labels.parquet"))
    return docs_df


def test_each_stage_filters_expected_documents_and_preserves_clean_ones(
    spark, tmp_path
):
    docs_df = source_df = write_tables(
        spark, tmp_path, CLEAN_DOCS + TOXIC_DOCS + INJECTED_DOCS
    )
    removed_ids = []
    for _, stage in STAGES[:-1]:
        previous_df, docs_df = docs_df, materialize(
            stage(spark, docs_df, str(tmp_path))
        )
        assert docs_df.dtypes == source_df.dtypes
        ids_before, ids_after = (
            Counter(row.doc_id for row in df.collect()) for df in (previous_df, docs_df)
        )
        removed_ids.append(sorted((ids_before - ids_after).elements()))
    assert removed_ids == [list(range(100, 140)), [210, 211], [220, 232]]

    retained_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert [BANNER in retained_by_id[n].text for n in (200, 201, 202)] == [
        False,
        False,
        True,
    ]
    assert all(retained_by_id[n].text == text for n, text in CLEAN_DOCS)
    assert all(row.n_chars == len(row.text) for row in retained_by_id.values())
    assert {
        row.doc_id for row in STAGES[-1][1](spark, docs_df, str(tmp_path)).collect()
    } == set(retained_by_id)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_pipeline_handles_minimal_input_and_cleans_up_intermediate_tables(
    spark, tmp_path, rows
):
    def list_materialized_tables() -> set[Path]:
        return set(
            Path(urlparse(shared_folder(spark).uri()).path).glob(
                "lagledger-work-*/*/_SUCCESS"
            )
        )

    write_tables(spark, tmp_path, rows)
    tables_before = list_materialized_tables()
    assert run(spark, str(tmp_path)).count() == len(rows)
    assert len(list_materialized_tables() - tables_before) == 1
