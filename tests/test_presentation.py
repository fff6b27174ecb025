"""Test links, headers and HTML rendering for arbitrary query results."""

import pytest

from lagledger.files import SharedPath
from lagledger.operators.presentation import (
    header,
    hide_columns,
    render_html_rows,
    link_titles,
    format_for_display,
)
from lagledger.sinks import html
from tests.support import sorted_tuples

BASE_URL = "https://h.example/q"


def link(query_id: int, label: str) -> str:
    return (
        f'<a href="{BASE_URL}/addedit?queryId={query_id}" target="_blank">{label}</a>'
    )


def test_formats_column_names_as_headers():
    assert list(
        map(header, ["time_taken", "cnt", "count", "URL", "max_time_taken"])
    ) == [
        "Time Taken (in seconds)",
        "Number of Queries",
        "Count",
        "Url",
        "Max Time Taken (in seconds)",
    ]


def test_links_query_name_when_title_is_missing(spark):
    df = spark.sql("VALUES (20, 'A<B'), (NULL, 'C&D') AS t (query_id, `Query Name`)")
    assert sorted_tuples(link_titles(df, BASE_URL)) == [
        (20, link(20, "A&lt;B")),
        (None, "C&amp;D"),
    ]


@pytest.mark.parametrize(
    "sql", ["SELECT '<' AS title", "SELECT 1 AS query_id, '<' AS name"]
)
def test_skips_links_when_id_or_title_is_missing(spark, sql):
    df = spark.sql(sql)
    assert link_titles(df, BASE_URL) is df


def test_adds_link_column_for_id_without_title(spark):
    display_df = format_for_display(
        spark.sql("VALUES (10, 'Stock'), (NULL, 'x') AS t (query_id, `Query Name`)"),
        BASE_URL,
    )
    assert display_df.columns == ["Query Id", "Query Name", "Url"]
    assert sorted_tuples(display_df) == [
        (10, "Stock", link(10, "Click here")),
        (None, "x", None),
    ]


def test_hide_columns_accepts_string_or_list_and_warns_on_missing_columns(
    spark, caplog
):
    df = spark.sql("SELECT 1 AS query_id, 2 AS q")
    assert hide_columns(df, "query_id").columns == ["q"]
    assert hide_columns(df, ["query_id", "absent"]).columns == ["q"]
    assert "absent" in caplog.text


def test_cells_are_escaped_once_regardless_of_column_names(spark):
    df = spark.sql(
        "SELECT 1 AS query_id, '&' AS title, '<' AS `a.b`, NULL AS `a.b`, DATE '2024-09-05' AS date"
    )
    cells = [link(1, "&amp;"), "&lt;", "", "05 Sep 2024 00:00:00"]
    assert sorted_tuples(
        render_html_rows(format_for_display(df, BASE_URL, "query_id"))
    ) == [(f"<tr><td>{'</td><td>'.join(cells)}</td></tr>",)]


@pytest.mark.parametrize(
    ("columns", "cells"),
    [
        ("7 query_id, '/keep/me' url", ["7", "/keep/me", link(7, "Click here")]),
        (
            "7 query_id, 8 query_id, 'a' title, '<' title",
            ["7", "8", link(7, "a"), "&lt;"],
        ),
        ("'none' query_id, 5 title", ["none", "5"]),
        ("13 start_time, '07/01' date, '2024' date", ["13", "07/01", "2024"]),
        (
            "'2024-09-05 15:04:05.9' start_time, '2024-99-99' date",
            ["05 Sep 2024 15:04:05", "2024-99-99"],
        ),
    ],
)
def test_renders_arbitrary_schemas_without_losing_values(spark, columns, cells):
    html_df = render_html_rows(
        format_for_display(spark.sql(f"SELECT {columns}"), BASE_URL)
    )
    assert sorted_tuples(html_df) == [(f"<tr><td>{'</td><td>'.join(cells)}</td></tr>",)]


def test_write_html_table_overwrites_single_file_with_complete_table(spark, tmp_path):
    for n_rows in (500_000, 3, 0):
        df = spark.range(0, n_rows, numPartitions=12).selectExpr(
            "id || '\\n</tr>' AS id"
        )
        html.write_html_table(df, SharedPath(spark, tmp_path / "table.html"))
        body = "".join(
            f"<tr><td>{row_id}\n&lt;/tr&gt;</td></tr>" for row_id in range(n_rows)
        )
        expected = (
            f"<table><thead><tr><th>id</th></tr></thead><tbody>{body}</tbody></table>"
        )
        assert (tmp_path / "table.html").read_text() == expected
        assert [file.name for file in tmp_path.glob("[!.]*")] == ["table.html"]
