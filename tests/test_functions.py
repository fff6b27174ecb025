"""Unit tests for column expressions. The malformed bytes and URLs are synthetic test data."""

from datetime import date, datetime
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, concat_ws, lit, sort_array, transform
from pyspark.sql.pandas.types import from_arrow_schema

from lagledger.functions import markup, numbers, statements, text, times, urls

BASE_URL = "https://app.example/ui/#/queries"
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 15, 999_999)


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that evaluates a column expression and maps each input value to its result."""

    def run(column_fn, values) -> dict:
        table = pa.table({"value": list(values)})
        df = spark.createDataFrame(
            table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
        )
        return dict(
            zip(values, df.select(column_fn(col("value"))).toArrow()[0].to_pylist())
        )

    return run


def test_millis_to_seconds_rounds_half_away_from_zero(evaluate):
    cases = {
        2500: 3,
        2499: 2,
        500: 1,
        499: 0,
        -499: 0,
        -500: -1,
        2**63 - 1: 9223372036854776,
        None: None,
    }
    assert evaluate(times.millis_to_seconds, cases) == cases


def test_micros_to_seconds_truncates_toward_zero(evaluate):
    cases = {999_999: 0, -1_200_000: -1, 90_000_900_000: 90_000, None: None}
    assert evaluate(times.micros_to_seconds, cases) == cases


def test_runs_from_rows_divides_by_rows_per_run_and_rounds(evaluate):
    cases = {0: 0, 1: 1, 2: 1, 3: 2, 5: 3}
    assert evaluate(numbers.runs_from_rows, cases) == cases
    assert evaluate(lambda row_count: numbers.runs_from_rows(row_count, 3), [4, 5]) == {
        4: 1,
        5: 2,
    }


def test_report_bounds_span_the_previous_calendar_day(evaluate):
    cases = {
        date(2024, 3, 1): [datetime(2024, 2, 29), datetime(2024, 2, 29, 23, 59, 59)]
    }
    assert evaluate(lambda as_of: array(*times.report_bounds(as_of)), cases) == cases


def test_display_time_drops_fractional_seconds_without_time_zone_shift(evaluate):
    cases = {
        datetime(2024, 9, 5, 3, 4, 5, 999_000): "05 Sep 2024 03:04:05",
        DST_GAP_TIMESTAMP: "10 Mar 2024 02:30:15",
        None: None,
    }
    assert evaluate(times.display_time, cases) == cases


def test_hour_start_truncates_wall_clock_time(evaluate):
    cases = {
        DST_GAP_TIMESTAMP: datetime(2024, 3, 10, 2),
        datetime(1969, 12, 31, 23, 59): datetime(1969, 12, 31, 23),
    }
    assert evaluate(times.hour_start, cases) == cases


def test_is_paged_is_case_insensitive_and_whitespace_sensitive(evaluate):
    cases = {
        "a LIMIT 0, 101": True,
        "limit 0, 1010": True,
        "limit 0,101": False,
        "top 0, 101": False,
        None: None,
    }
    assert evaluate(statements.is_paged, cases) == cases
    cases = {"FETCH FIRST (1)": True, "fetch first 1": False}
    assert (
        evaluate(lambda sql: statements.is_paged(sql, "fetch first (1)"), cases)
        == cases
    )


def test_is_backup_is_case_sensitive_and_accepts_any_separator(evaluate):
    cases = {
        b"a SQL_NO_CACHE": True,
        b"SQL\nNO\xffCACHE": True,
        b"sql_no_cache": False,
        b"CACHE": False,
        None: None,
    }
    assert evaluate(statements.is_backup, cases) == cases


def test_statement_shape_normalizes_literals_case_and_whitespace(evaluate):
    cases = {
        b" SELECT a\tFROM t1\n WHERE b IN (1, 22,'x') ": "select a from t? where b in (?)",
        "SELECT 'a''b', É".encode(): "select ?, É",
        b"": "",
    }
    assert evaluate(statements.statement_shape, cases) == cases


def test_extract_predicate_columns_resolves_aliases_and_skips_non_indexable_predicates(
    evaluate,
):
    def describe_predicates(sql):
        predicates = statements.extract_predicate_columns(
            statements.normalize_statement(sql)
        )
        labels = transform(
            predicates,
            lambda pred: concat_ws(" ", pred.table_name, pred.column_name, pred.use),
        )
        return sort_array(labels)

    cases = {
        "SELECT a.x FROM lab.`Kits` a JOIN lots2 AS b ON b.kit = a.id WHERE (a.site IN (1,2) OR b.made>='x')": [
            "kits id join",
            "kits site equality",
            "lots2 kit join",
            "lots2 made range",
        ],
        "update kits set site = 1 where owner is null and note like 'where x = 1'": [
            "kits note range",
            "kits owner equality",
        ],
        "select 1 from kits where kits.site = 1 and flags & 4 <> 0 and kind <> 2 /* and x = 1 */": [
            "kits site equality"
        ],
        "select 1 from kits a join lots b using (id) where ambiguous = 1 and z.unknown = 1": [],
        "select 1 from kits a where "
        + " or ".join(f"a.n = {n}" for n in range(5_000))
        + " or a.last > 0": [
            "kits last range",
            "kits n equality",
        ],
        "commit": [],
    }
    assert evaluate(describe_predicates, cases) == cases


def test_urls_are_normalized(evaluate):
    cases = {
        "https://h.example/app/#/queries": "https://h.example/app",
        "HTTPS://u@H.example:8443/a?x=1": "https://u@H.example:8443/a",
        "http://h.example/a//": "http://h.example/a/",
        "http://h.example/a;v=1/b;s=2": "http://h.example/a;v=1/b",
        "http://h.example/a b": "http://h.example/a b",
        "http://[::1]/": "http://[::1]",
        "http://[bad/a": "Unknown Server URL",
        "h.example/a": "://h.example/a",
        "": ":/",
        None: None,
    }
    assert evaluate(urls.normalize_url, cases) == cases


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("aB1:/;?#@. ", max_size=12), min_size=50, max_size=50))
def test_normalize_url_matches_urlparse_for_http_urls(evaluate, suffixes):
    parsed = {
        url: urlparse(url)
        for suffix in suffixes
        for url in (f"Http:{suffix}", f"https://{suffix}")
    }
    expected = {
        url: f"{p.scheme}://{p.netloc}{p.path}".removesuffix("/")
        for url, p in parsed.items()
    }
    assert evaluate(urls.normalize_url, expected) == expected


def test_api_route_strips_host_and_parameterizes_ids(evaluate):
    cases = {
        "https://h.example/v2/kits/1/2//?x=/3": "/v2/kits/{id}/{id}",
        "7/a7;s=1": "{id}/a7",
        "/": "",
        None: None,
    }
    assert evaluate(urls.api_route, cases) == cases


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.binary(max_size=8), min_size=50, max_size=50))
def test_decode_utf8_matches_stdlib_for_arbitrary_bytes(evaluate, values):
    expected = {
        value: value.decode(errors="replace")
        for value in [*values, b"a\xffb", "😀".encode()]
    }
    assert evaluate(text.decode_utf8, expected) == expected


def test_anchor_escapes_label_exactly_once(evaluate):
    opening_tag = f'<a href="{BASE_URL}/addedit?queryId=20" target="_blank">'
    labels = {'A<B & "C"': "A&lt;B &amp; &quot;C&quot;", "&lt;": "&amp;lt;", None: ""}
    cases = {label: f"{opening_tag}{escaped}</a>" for label, escaped in labels.items()}
    assert (
        evaluate(
            lambda label: markup.anchor(
                urls.saved_query_url(lit(20.0), BASE_URL), label
            ),
            cases,
        )
        == cases
    )
