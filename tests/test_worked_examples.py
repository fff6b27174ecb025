"""Test analysis jobs on small synthetic edge-case datasets against hand-calculated results."""

from datetime import date, timedelta

import pytest

from lagledger.jobs import all_jobs
from tests.support import at, records, sorted_tuples, write_source

NOON = at("15 12:00")
USERS = records("user_id", (1,), (2,), (3,))


def second(offset_seconds: float):
    return NOON + timedelta(seconds=offset_seconds)


def day(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


def make_audit_records(columns: str, *rows: tuple) -> list[dict]:
    return records(
        f"audit_id {columns}",
        *((audit_id, *row) for audit_id, row in enumerate(rows, 1)),
    )


def calls(*rows: tuple) -> list[dict]:
    return records(
        "call_id call_start_time call_end_time",
        *((call_id, *row) for call_id, row in enumerate(rows)),
    )


def make_time_interval(start, duration_ms: float) -> tuple:
    return start, start + timedelta(milliseconds=duration_ms)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(
        job_name: str, options: dict | None = None, **tables: list[dict]
    ) -> list[tuple]:
        return sorted_tuples(
            all_jobs()[job_name](
                spark, write_source(tmp_path, **tables), **(options or {})
            )
        )

    return run_job


def test_overlapping_reruns(run):
    rows = make_audit_records(
        "run_by time_of_exec time_to_finish query_sql",
        (1, second(0), 10_000, "a"),
        (1, second(0), 5_000, "a"),  # same start time, so not a rerun
        (1, second(4), None, "a"),
        (
            1,
            second(5),
            -1,
            "a",
        ),  # starts exactly when run 2 ends, so only overlaps run 1
        (1, second(10), 1, "a"),  # starts exactly when run 1 ends, so no overlap
        (2, second(1), 1, "a"),
        (1, second(1), 1, "A"),
    )
    assert run("overlapping_reruns", query_audit=rows + rows[:3]) == [
        (3, 1, None, second(4), 2, NOON),
        (4, 1, None, second(5), 1, NOON),
    ]


def test_peak_api_concurrency(run):
    intervals = [
        ("09:30", "12:00"),
        ("09:40", "09:50"),
        ("09:50", "09:55"),
        ("11:10", "11:10"),
        ("13:10", "13:00"),
    ]
    rows = calls(*((at(f"15 {start}"), at(f"15 {end}")) for start, end in intervals))
    assert run("peak_api_concurrency", api_calls=rows + rows[:1]) == [
        (at("15 09:00"), 2, at("15 09:40")),
        (at("15 10:00"), 1, at("15 10:00")),
        (at("15 11:00"), 1, at("15 11:00")),
    ]


def test_late_row_corrections(run):
    arrivals = [
        (1, None),
        (1, at("16 00:59:59.999999")),
        (2, NOON),
        *[(2, at("16 01:00"))] * 2,
        (3, at("18 00:00")),
    ]
    rows = make_audit_records(
        "query_id time_of_exec query_sql run_by logged_at",
        *((7, NOON, "a", *arrival) for arrival in arrivals),
    )
    assert run("late_row_corrections", users=USERS, query_audit=rows) == [
        (day(15), 1, 1, 2, 2, 2),
        (day(15), 2, 2, 1, 1, 3),
        (day(15), 3, None, 3, 0, 1),
    ]


def test_api_latency_anomalies(run):
    latency_ms_by_hour = dict.fromkeys(range(23), 100) | {
        23: 900,
        24: 300.9,
        25: 301,
        170: 301,
        172: 301,
    }
    rows = calls(
        *(
            make_time_interval(NOON + timedelta(hours=hour), latency_ms)
            for hour, latency_ms in latency_ms_by_hour.items()
        )
    )
    assert [row[2:] for row in run("api_latency_anomalies", api_calls=rows)[23:]] == [
        (900, None, False),  # only 23 hours of history, too few for a baseline
        (300, 100, False),
        (301, 100, True),
        (301, 100, True),  # hours 2 to 25 fall within the 7-day lookback window
        (301, None, False),
    ]


def test_backup_impact_on_api(run):
    statements = records(
        "start_time query_time sql_text",
        (second(0), 10_000_000, b"SQL_NO_CACHE"),
        (second(5), 10_000_000, b"SQL\nNO CACHE"),
        (second(15), 10_000_000, b"sql_no_cache"),
    )
    rows = calls(
        *(
            make_time_interval(second(start), latency_ms)
            for start, latency_ms in [(-1, 10), (0, 400), (7, 500), (15, 30)]
        )
    )
    assert run("backup_impact_on_api", slow_log=statements, api_calls=rows) == [
        (day(15), False, 2, 20.0, 10),
        (day(15), True, 2, 450.0, 400),
    ]


def test_rolling_active_users(run):
    queries = make_audit_records(
        "run_by time_of_exec",
        (1, at("01 23:59:59.5")),
        (2, at("07 00:00")),
        (9, at("07 00:00")),
    )
    api_calls = records(
        "call_id user_id call_start_time",
        (1, 2, at("07 10:00")),
        (2, 2, at("09 10:00")),
        (3, 3, None),
    )
    date_range = {"first_day": day(6), "last_day": day(9)}
    assert run(
        "rolling_active_users",
        date_range,
        users=USERS,
        query_audit=queries,
        api_calls=api_calls,
    ) == [
        (day(6), 0, 1, 0),
        (day(7), 1, 2, 1),
        (day(8), 0, 1, 0),
        (day(9), 1, 1, 0),
    ]


def test_slow_time_by_table(run):
    statements = records(
        "query_time sql_text",
        (5, b"SELECT 'from quoted' FROM `lab`.`Kits` a JOIN\nkits b join lots2"),
        (7, b"update kits set valid_from x"),
        (None, b"insert into bins select * from (values 1)"),
        (9, b"select SQL_NO_CACHE * from kits"),
    )
    assert run("slow_time_by_table", slow_log=statements) == [
        ("bins", 1, None, None),
        ("kits", 2, 12, 7),
        ("lots2", 1, 5, 5),
    ]


def test_saved_query_regressions(run):
    durations_by_query = {
        1: {"14 23:59:59.9": [1, 1, 10, 50, 50, 50], "15 00:00": [20] * 5},
        2: {"08 00:00": [10] * 5, "15 00:00": [19] * 5},
        3: {"08 00:00": [10, 10, 10, 10, -1], "15 00:00": [90] * 5},
        4: {"01 00:00": [10] * 5, "15 00:00": [90] * 5},
        5: {"08 00:00": [0] * 5, "15 00:00": [90] * 5},
    }
    runs = [
        (query_id, at(start), ms, "a")
        for query_id, durations_by_start in durations_by_query.items()
        for start, durations in durations_by_start.items()
        for ms in durations
    ]
    rows = make_audit_records("query_id time_of_exec time_to_finish query_sql", *runs)
    saved_queries = records(
        "query_id title", *((query_id, "Stock") for query_id in durations_by_query)
    )
    regressions = run(
        "saved_query_regressions", query_audit=rows, saved_queries=saved_queries
    )
    assert regressions == [(1, day(15), "Stock", 5, 20, 6, 10)]


def test_log_completeness_by_hour(run):
    arrival_times = [
        at("15 23:59:59.9"),
        at("16 00:00"),
        at("16 00:59:59"),
        at("16 02:00"),
        None,
    ]
    assert run(
        "log_completeness_by_hour",
        query_audit=make_audit_records(
            "time_of_exec logged_at", *zip([NOON] * 5, arrival_times)
        ),
    ) == [
        ("query_audit", 0, 1, 0.25),
        ("query_audit", 1, 2, 0.75),
        ("query_audit", 2, 0, 0.75),
        ("query_audit", 3, 1, 1.0),
    ]


def test_recurring_ad_hoc_queries(run):
    rows = make_audit_records(
        "query_id run_by time_of_exec time_to_finish query_sql",
        (None, 1, at("10 00:00"), 5, "select 1"),
        (None, 2, at("11 00:00"), -5, "SELECT  'x'"),
        (None, None, at("12 00:00"), 6, "select 3"),
        (7, 3, at("13 00:00"), 9, "select 4"),
        *(
            (None, 1, at(start), 1, "commit")
            for start in ("10 00:00", "10 23:59:59.5", "11 00:00")
        ),
    )
    assert run("recurring_ad_hoc_queries", query_audit=rows) == [
        ("select ?", 3, 2, 3, 11, at("12 00:00"))
    ]


def test_result_cache_savings(run):
    rows = make_audit_records(
        "query_id time_of_exec time_to_finish query_sql",
        (
            1,
            second(0),
            2000,
            "a",
        ),  # cache miss; with a 60s TTL, the entry expires at 62s
        (None, second(0), 900_000, "a"),  # cache hit; does not refresh the TTL
        (1, second(61.999999), 30, "a"),
        (1, second(62), 0, "a"),  # cache miss with a 60s TTL
        (1, second(63), 400, "A"),  # different SQL text, so a different cache key
        (1, second(64), -1, "a"),
        (1, second(64), 1, ""),
    )
    assert run(
        "result_cache_savings", {"lifetimes": [60, 600]}, query_audit=rows + rows[:3]
    ) == [
        (60, 1, 4, 1, 2430, 30),
        (60, None, 1, 1, 900_000, 900_000),
        (600, 1, 4, 2, 2430, 30),
        (600, None, 1, 1, 900_000, 900_000),
    ]


def test_timer_driven_runs(run):
    # The row at 1.5s is grouped into the first run, leaving gaps of 60, 62, 64, 66.1, 66.1 and 500 seconds.
    start_offsets = [0, 1.5, 60, 122, 186, 252.1, 318.2, 818.2]
    rows = make_audit_records(
        "run_by query_id time_of_exec time_to_finish",
        *((1, 7, second(offset), 500) for offset in start_offsets),
    )
    assert run("timer_driven_runs", {"min_runs": 3}, query_audit=rows + rows[4:5]) == [
        (1, 7, second(0), second(186), 4, 62.0, 6, 3000),
        (1, 7, second(186), second(318.2), 3, 66.1, 4, 2000),
    ]
