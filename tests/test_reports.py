"""Test the five reports, the digest and custom SQL on hand-written logs against manually computed results."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import raise_error

from lagledger.files import SharedPath
from lagledger.plans.reports import digest, rankings, standard
from lagledger.plans.reports.archive import publish_report_archive
from lagledger.plans.reports.custom import run_sql
from lagledger.plans.reports.history import store_report, write_report
from lagledger.plans.reports.standard import MOST_ACTIVE_USERS, REPORTS
from lagledger.sources import TABLES, Logs, SourceError
from tests.support import list_file_mtimes, sorted_tuples

STOCK_LINK = '<a href="https://app.example/ui/#/queries/addedit?queryId=10" target="_blank">Stock</a>'


@pytest.fixture
def frames(spark, example_logs) -> dict:
    return {table.name: Logs(spark, example_logs).read(table) for table in TABLES}


def test_slowest_saved_queries(spark, example_logs):
    assert sorted_tuples(rankings.slowest_saved_queries(spark, example_logs)) == [
        (1, 10, "Stock", "Ann Lee", 3),
        (2, 20, "A<B & C", None, 1),
        (3, 20, "A<B & C", "Cy Diaz", 0),
        (4, 30, None, "Cy Diaz", None),
    ]


def test_most_run_saved_queries(spark, example_logs):
    assert sorted_tuples(rankings.most_run_saved_queries(spark, example_logs)) == [
        (1, 10, "Stock", "Ann Lee", 3),
        (2, 20, "A<B & C", "Cy Diaz", 1),
        (3, 20, "A<B & C", None, 1),
        (4, 30, None, "Cy Diaz", 1),
    ]


def test_most_active_users(spark, example_logs):
    assert sorted_tuples(rankings.most_active_users(spark, example_logs)) == [
        (1, "Ann Lee", 3),
        (2, "Cy Diaz", 3),
        (3, "Ann Lee", 2),
        (4, None, 1),
        (5, None, 1),
    ]


def test_slowest_api_calls(spark, example_logs, tmp_path):
    report_df = rankings.slowest_api_calls(spark, example_logs, output=tmp_path)
    assert sorted_tuples(report_df.select("rank", "name", "url", "time_taken")) == [
        (1, "Cy Diaz", "/b", 10),
        (2, "Ann Lee", "/a", 1),
        (3, "Ann Lee", "/g", 1),
        (4, "Ann Lee", "/d", -1),
        (5, None, "/c", None),
    ]
    page = (tmp_path / "slow_api_calls.html").read_text()
    assert (
        "<td>15 Jan 2024 10:00:00</td><td>15 Jan 2024 10:00:02</td><td>/a</td>" in page
    )
    assert (
        page.index(">/b<")
        < page.index(">/a<")
        < page.index(">/g<")
        < page.index(">/d<")
        < page.index(">/c<")
    )


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize(
    ("probed", "kept"),
    [(3, ["/a", "/b", "/e", "/g"]), (2, ["/a", "/b", "/c", "/d", "/e", "/g"])],
)
def test_call_prefilter_keeps_ties_and_is_skipped_with_too_few_known_users(
    spark, example_logs, monkeypatch, probed, kept
):
    monkeypatch.setattr(standard, "PROBED_CALLS", probed)
    logs = Logs.of_day_before(spark, example_logs, date(2024, 1, 16))
    candidates_df = standard.calls_in_contention(
        standard.dated_calls(logs), logs, limit=2
    )
    assert [url for (url,) in sorted_tuples(candidates_df.select("url"))] == kept
    assert sorted_tuples(
        standard.SLOWEST_API_CALLS.rank(logs, limit=2).select("rank", "url")
    ) == [(1, "/b"), (2, "/a")]


def test_slowest_statements(spark, example_logs):
    assert sorted_tuples(
        rankings.slowest_statements(spark, example_logs).drop("start_time")
    ) == [
        (1, "select 1", 90_000, "app"),
        (2, "select sql_no_cache 3", 5, "app"),
        (3, "select 2", 5, "app"),
        (4, "select a<b", 0, None),
    ]


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.name)
def test_daily_report_matches_top_rows_for_same_day_in_history(
    spark, awkward_logs, report
):
    day = date(2024, 1, 22)
    history = sorted_tuples(report.rank(Logs(spark, awkward_logs), limit=2_000))
    assert sorted_tuples(report.rank(Logs(spark, awkward_logs, day, day), limit=3)) == [
        row for row in history if row[0] == day and row[1] <= 3
    ]


def test_report_overwrites_output_file(spark, example_logs, tmp_path):
    table_prefix = "<table><thead><tr><th>Title</th><th>Name</th><th>Time Taken (in seconds)</th></tr></thead><tbody>"
    file = tmp_path / "slowest_running_queries.html"

    rankings.slowest_saved_queries(spark, example_logs, limit=1, output=tmp_path)
    assert (
        file.read_text()
        == f"{table_prefix}<tr><td>{STOCK_LINK}</td><td>Ann Lee</td><td>3</td></tr></tbody></table>"
    )
    empty_df = rankings.slowest_saved_queries(
        spark, example_logs, as_of=date(2024, 3, 1), output=tmp_path
    )
    assert file.read_text() == f"{table_prefix}</tbody></table>"
    assert (empty_df.count(), empty_df.columns) == (
        0,
        ["rank", "query_id", "title", "name", "time_taken"],
    )


def test_digest_contains_server_link_and_sections_in_order(
    spark, example_logs, tmp_path
):
    sections = sorted_tuples(
        digest.daily_digest(
            spark, example_logs, link_base="HTTPS://h.example/ui/#/q", output=tmp_path
        )
    )
    page = (tmp_path / "digest.html").read_text()

    server_link = (
        '<a href="https://h.example/ui" target="_blank">https://h.example/ui</a>'
    )
    assert f"{server_link}</p>{''.join(html for *_, html in sections)}</body>" in page
    assert 'href="HTTPS://h.example/ui/#/q/addedit?queryId=10"' in page
    for report, (_, _, title, html) in zip(REPORTS, sections, strict=True):
        assert (
            html == f"<h3>{title}</h3>{(tmp_path / report.file_name).read_text()}<br>"
        )


def test_digest_writes_nothing_when_link_base_or_table_is_missing(
    spark, frames, tmp_path
):
    with pytest.raises(ValueError, match="link base"):
        digest.daily_digest(spark, frames, link_base="", output=tmp_path)
    del frames["slow_log"]
    with pytest.raises(SourceError, match="slow_log"):
        digest.daily_digest(spark, frames, output=tmp_path)
    assert not list(tmp_path.iterdir())


def test_digest_propagates_report_failure(spark, frames, tmp_path):
    failing_col = raise_error("disk on fire").cast("long")
    frames["slow_log"] = frames["slow_log"].withColumn("query_time", failing_col)
    with pytest.raises(PySparkException, match="disk on fire"):
        digest.daily_digest(spark, frames, output=tmp_path)
    assert not list(tmp_path.iterdir())


def test_rerun_overwrites_only_target_partition_even_when_result_is_empty(
    spark, frames, tmp_path
):
    def count_rows_by_day(history_df) -> dict[int, int]:
        return {
            day.day: count
            for day, count in sorted_tuples(history_df.groupBy("report_date").count())
        }

    assert count_rows_by_day(write_report(spark, frames, output=tmp_path)) == {
        14: 1,
        15: 3,
        16: 1,
    }
    other_partition_files = {
        f"file://{file}"
        for file in tmp_path.glob("most_active_users/*/report_date=2024-01-1[46]/part*")
    }

    frames["users"] = frames["users"].limit(0)
    previous_day_logs = Logs.of_day_before(spark, frames, date(2024, 1, 16))
    rerun_df = store_report(
        MOST_ACTIVE_USERS, previous_day_logs, SharedPath(spark, tmp_path)
    )
    assert count_rows_by_day(rerun_df) == {14: 1, 16: 1}
    assert set(rerun_df.inputFiles()) == other_partition_files


def test_custom_sql_resolves_tables_binds_as_of_and_applies_formatting(
    spark, example_logs, tmp_path
):
    sql = (
        "SELECT query_id, title, :as_of AS date FROM Saved_Queries WHERE query_id = 10"
    )
    df = run_sql(
        spark, example_logs, sql=sql, name="mine", hidden=["query_id"], output=tmp_path
    )
    assert sorted_tuples(df) == [(10, "Stock", date(2024, 1, 16))]
    assert (tmp_path / "mine.html").read_text() == (
        "<table><thead><tr><th>Title</th><th>Date</th></tr></thead>"
        f"<tbody><tr><td>{STOCK_LINK}</td><td>16 Jan 2024 00:00:00</td></tr></tbody></table>"
    )


def test_invalid_sql_raises_and_writes_nothing(spark, example_logs, tmp_path):
    with pytest.raises(AnalysisException):
        run_sql(spark, example_logs, sql="SELECT absent FROM users", output=tmp_path)
    assert not list(tmp_path.iterdir())


def test_custom_sql_preserves_row_order_duplicate_columns_and_temp_views(
    spark, example_logs, tmp_path
):
    session = spark.newSession()
    session.range(1).createTempView("saved_queries")
    sql = """
        WITH own AS (SELECT * FROM saved_queries)
        SELECT * FROM own a JOIN saved_queries b ON a.query_id = b.query_id ORDER BY a.query_id DESC;
    """
    df = run_sql(session, example_logs, sql=sql, name="mine", output=tmp_path)
    assert (df.columns, [row[2] for row in df.collect()]) == (
        ["query_id", "title"] * 2,
        [30, 20, 10],
    )
    assert (
        (tmp_path / "mine.html")
        .read_text()
        .endswith("<td>10</td><td>Stock</td></tr></tbody></table>")
    )
    assert [table.name for table in session.catalog.listTables()] == ["saved_queries"]
    assert session.table("saved_queries").columns == ["id"]


def test_paging_clause_and_rows_per_run_are_configurable(spark, example_logs):
    ranked_df = rankings.most_run_saved_queries(
        spark, example_logs, paging_clause="limit 0,101", rows_per_run=1, limit=2
    )
    assert sorted_tuples(ranked_df) == [
        (1, 10, "Stock", "Ann Lee", 5),
        (2, 10, "Stock", "Cy Diaz", 2),
    ]


def test_history_can_be_filtered_by_date_range(spark, example_logs):
    ranked_df = digest.daily_top_k(spark, example_logs, first_day=date(2024, 1, 16))
    assert set(sorted_tuples(ranked_df.select("report_date"))) == {(date(2024, 1, 16),)}


def test_archive_publishes_incrementally_without_rewriting_other_days(
    spark, example_logs, tmp_path
):
    def publish(first_day: int, last_day: int):
        date_range = {
            "first_day": date(2024, 1, first_day),
            "last_day": date(2024, 1, last_day),
        }
        return publish_report_archive(
            spark, example_logs, output=tmp_path / "archive", **date_range
        )

    publish(14, 15)
    original_mtimes = list_file_mtimes(tmp_path / "archive/2024-01-14")
    assert publish(15, 17).count() == 15
    assert list_file_mtimes(tmp_path / "archive/2024-01-14") == original_mtimes
    index = (tmp_path / "archive/index.html").read_text()
    assert all(f'href="2024-01-{day}/digest.html"' in index for day in range(14, 18))
    digest.daily_digest(spark, example_logs, output=tmp_path)
    assert (tmp_path / "archive/2024-01-15/digest.html").read_text() == (
        tmp_path / "digest.html"
    ).read_text()
