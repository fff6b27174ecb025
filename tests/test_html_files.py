"""Tests for HTML files written by the executors, one per day and database."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.classic.dataframe import DataFrame

from lagledger.files import SharedPath
from lagledger.plans.reports.archive import (
    publish_database_tables,
    publish_report_archive,
)
from lagledger.sinks.html import read_html_files, write_html_files
from tests.support import (
    assert_matches_sql_definition,
    at,
    executed_plan,
    list_file_mtimes,
    mount_viewfs,
    records,
    write_source,
)

# Synthetic database names that cover file name edge cases.
DATABASES = [
    None,
    "",
    "lab",
    "Lab",
    "LAB",
    "../up",
    "a/b",
    "a b",
    "a-b",
    "_x",
    ".x",
    "é",
    "none.null",
    "x" * 300,
]


def slow_log(*rows: tuple) -> list[dict]:
    return records(
        "start_time db sql_text",
        *((at(f"{day} 12:00"), db, b"select\r\n'<\xc3\xa9>'") for day, db in rows),
    )


def write_pages(folder: SharedPath, pages: dict[str, str]) -> None:
    write_html_files(
        folder.spark.createDataFrame(list(pages.items()), "path string, html string"),
        folder,
    )


def test_writes_one_table_file_per_day_and_database(spark, tmp_path):
    source = write_source(
        tmp_path / "source",
        slow_log=slow_log(*((day, db) for day in (14, 15) for db in DATABASES)),
    )
    tables_df = publish_database_tables(spark, source, output=tmp_path)
    assert_matches_sql_definition(tables_df, "publish_database_tables", source)

    folder = tmp_path / "databases"
    files = {
        file: file.read_bytes().decode()
        for file in list_file_mtimes(folder)
        if file.suffix != ".crc"
    }
    assert files == {folder / row.path: row.html for row in tables_df.collect()}
    assert len({str(file).lower() for file in files}) == 2 * len(DATABASES)
    assert folder / "2024-01-15/lab.html" in files


def test_republishing_day_empties_stale_tables_and_preserves_other_days(
    spark, tmp_path
):
    old_source = write_source(
        tmp_path / "first", slow_log=slow_log((14, "lab"), (15, "lab"), (15, "old"))
    )
    new_source = write_source(
        tmp_path / "second", slow_log=slow_log((15, "lab"), (15, "lab"))
    )
    publish_database_tables(spark, old_source, output=tmp_path)
    other_day_mtimes = list_file_mtimes(tmp_path / "databases/2024-01-14")

    assert (
        publish_database_tables(
            spark, new_source, first_day=date(2024, 1, 15), output=tmp_path
        ).count()
        == 1
    )
    updated_html, empty_html = (
        (tmp_path / f"databases/2024-01-15/{db}.html").read_text()
        for db in ("lab", "old")
    )
    assert (
        updated_html.count("<tr><td>") == 2
        and empty_html == updated_html.partition("<tr><td>")[0] + "</tbody></table>"
    )
    assert list_file_mtimes(tmp_path / "databases/2024-01-14") == other_day_mtimes


@pytest.mark.parametrize("job", [publish_database_tables, publish_report_archive])
def test_pages_are_not_collected_to_driver(
    spark, example_logs, tmp_path, monkeypatch, job
):
    for method in ("collect", "toArrow", "toPandas", "toLocalIterator"):
        monkeypatch.setattr(DataFrame, method, None)
    job(
        spark,
        example_logs,
        first_day=date(2024, 1, 15),
        last_day=date(2024, 1, 16),
        output=tmp_path,
    )
    assert list(tmp_path.rglob("2024-01-16/*.html"))


def test_invalid_page_fails_write_and_leaves_files_unchanged(spark, tmp_path):
    def write(*pages: tuple) -> None:
        write_html_files(
            spark.createDataFrame(list(pages), "path string, html string"),
            SharedPath(spark, tmp_path),
        )

    write(("a/one.html", "<p>old</p>"))
    mtimes_before = list_file_mtimes(tmp_path)
    with pytest.raises(PySparkException, match="must end in a tag"):
        write(("a/one.html", "<p>new</p>"), ("a/two.html", "<p>cut o"))
    assert list_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize("in_view", [False, True])
def test_driver_file_system_call_count_is_independent_of_database_count(
    spark, tmp_path, monkeypatch, in_view
):
    calls = []
    original_in_hadoop = SharedPath.in_hadoop
    monkeypatch.setattr(
        SharedPath,
        "in_hadoop",
        lambda path: calls.append(str(path)) or original_in_hadoop(path),
    )
    root = mount_viewfs(spark, tmp_path) if in_view else tmp_path

    def count_fs_calls(n_databases: int) -> int:
        rows = slow_log(*((15, f"site_{i}") for i in range(n_databases)))
        source = write_source(tmp_path / f"source{n_databases}", slow_log=rows)
        output = f"{root}/é [{n_databases}]"
        assert (
            len(publish_database_tables(spark, source, output=output).collect())
            == n_databases
        )
        return sum(path.startswith(output) for path in calls)

    assert count_fs_calls(60) == count_fs_calls(2) > 0


def test_many_small_files_are_read_by_a_fixed_number_of_tasks(spark, tmp_path):
    pages = {f"a/{i}.html": f"<p>{i}</p>" for i in range(1000)}
    (tmp_path / "a").mkdir()
    for path, html in pages.items():
        (tmp_path / path).write_text(html)

    pages_df = read_html_files(SharedPath(spark, tmp_path), ["a"])
    assert dict(pages_df.collect()) == pages
    assert pages_df.rdd.getNumPartitions() == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_pages_are_not_broadcast_and_selecting_path_skips_content_read(
    spark, example_logs, tmp_path
):
    assert "Broadcast" not in executed_plan(
        publish_database_tables(spark, example_logs, output=tmp_path)
    )
    pages_df = read_html_files(
        SharedPath(spark, tmp_path / "databases"), ["2024-01-15"]
    )
    assert "content(" in executed_plan(pages_df) and "content(" not in executed_plan(
        pages_df.select("path")
    )


@pytest.mark.parametrize("arrow_has_the_file_system", [True, False])
def test_reads_only_requested_non_hidden_files(
    spark, tmp_path, monkeypatch, arrow_has_the_file_system
):
    if not arrow_has_the_file_system:
        monkeypatch.setattr(
            SharedPath, "for_arrow", lambda path: "unknown://store/folder"
        )
    folder = SharedPath(spark, tmp_path)
    pages = {"a/one.html": "<p>é\r\n</p>", "a/50% b.html": "<p>2</p>"}
    write_pages(
        folder,
        pages
        | dict.fromkeys(
            ["a/_x.html", "a/.x.html", "a/one.html.bak", "b/one.html"], "<p>3</p>"
        ),
    )
    (tmp_path / "a/empty.html").touch()
    (tmp_path / "bare").mkdir()

    assert dict(read_html_files(folder, ["a", "bare", "absent"]).collect()) == pages
    assert set(
        dict(read_html_files(folder, ["a", "b"], "{one,two}.html").collect())
    ) == {"a/one.html", "b/one.html"}
    assert read_html_files(folder / "absent", ["a"]).count() == 0


def test_hadoop_written_file_remains_readable_by_hadoop_after_overwrite(
    spark, tmp_path
):
    folder = SharedPath(spark, tmp_path)
    html = f"<p>{'é' * 700}</p>"
    (folder / "a/one.html").write_text("<p>old</p>")
    write_pages(folder, {"a/one.html": html})
    assert (folder / "a/one.html").read_text() == html


def test_rows_with_same_path_are_concatenated_into_one_file(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [("one.html", "<p>1</p>")] * 2, "path string, html string"
    )
    write_html_files(pages_df, SharedPath(spark, tmp_path))
    assert (tmp_path / "one.html").read_text() == "<p>1</p>" * 2


def test_staged_file_rename_tasks_are_idempotent(spark, tmp_path, monkeypatch):
    original_foreach = DataFrame.foreachPartition
    monkeypatch.setattr(
        DataFrame,
        "foreachPartition",
        lambda df, fn: [original_foreach(df, fn) for _ in range(2)],
    )
    pages = {"one.html": "<p>1</p>", "a/b/two.html": "<p>2</p>"}
    write_pages(SharedPath(spark, tmp_path), pages)
    assert {
        file.relative_to(tmp_path).as_posix(): file.read_text()
        for file in list_file_mtimes(tmp_path)
    } == pages


def test_write_fails_when_staged_file_cannot_be_renamed(spark, tmp_path):
    (tmp_path / "a/one.html/taken").mkdir(parents=True)
    with pytest.raises(Py4JJavaError, match="one.html"):
        write_pages(SharedPath(spark, tmp_path), {"a/one.html": "<p>1</p>"})
    assert not list_file_mtimes(tmp_path)
