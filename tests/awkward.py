"""Small test logs dense in edge cases: ties, boundary values, nulls, duplicates and hot keys.

All names, URLs and statements, including the corrupted ones, are synthetic test data.
"""

import random
from collections.abc import Sequence
from datetime import datetime, timedelta

ANCHOR_TIMES = [
    datetime(2024, 1, 8, 9),
    datetime(2024, 1, 14, 23, 50),
    datetime(2024, 1, 15),
    datetime(2024, 1, 15, 12),
    datetime(2024, 1, 15, 23, 59, 59),
    datetime(2024, 1, 16, 1),
    datetime(2024, 1, 22),
    datetime(2024, 1, 29),
    # DST starts on this day in the test session's time zone, skipping the hour from 02:00.
    datetime(2024, 3, 10, 1, 59, 59),
]
OFFSET_MINUTES = [0, 0, 0, 0, 10, 20, 30, 60, 120]
OFFSET_MICROS = [
    0,
    0,
    0,
    1,
    -1,
    500_000,
    1_000_000,
    2_000_000,
    2_000_001,
    -2_000_000,
    3_000_000,
    4_000_000,
]
DURATIONS_MS = [
    0,
    -500,
    -1500,
    1,
    499,
    500,
    1000,
    1000,
    2000,
    2500,
    10_000,
    59_999,
    60_000,
    60_000,
    3_600_000,
]
DURATIONS_US = [
    0,
    -1_500_000,
    1,
    2,
    999_999,
    1_000_000,
    2_000_000,
    10_000_000,
    600_000_000,
    3_600_000_000,
]

AUDIT_TEXTS = [
    "select 1",
    "select 1",
    "select 1",
    "SELECT count(*) FROM kits",
    "select 1 LIMIT 0, 101",
    "select 1 limit 0, 1010",
    "select 1 limit 0,101",
    "select '<é & \"😀\">'",
    "",
]
STATEMENT_TEXTS = [
    *(text.encode() for text in AUDIT_TEXTS),
    b"SELECT SQL_NO_CACHE * FROM kits",
    b"SELECT SQL\nNO\xffCACHE 1",
    b"select sql_no_cache 1",
    b"SELECT SQLNOCACHE 1",
    b"SELECT\x0b a FROM\t`Lab`.`T1`  JOIN\nfrom x WHERE a IN (1, 2,'from y') \r\n",
    b"update a.b.c set d = 'open",
    b"insert into t. select * from \xc3\x89t\xe2\x82 join \xed\xa0\x80 xfrom q",
    b" 12 , 13 ",
]
URLS = [
    "https://h.example/api/v2/kits/1",
    "https://h.example/api/v2/kits/22/",
    "/api/v2/kits/3/4;s=1/5?x=/6",
    "HTTPS://u@H.example:8443/a//?x=1",
    "http://h.example;p/7#/8",
    "http://[bad/a",
    "http://[::1]/a b/<é>",
    "git+ssh://h.example/9",
    "12/a1/34\n",
    "//",
    "",
]


def generate_edge_case_tables(
    seed: int = 0, n_rows: int = 400
) -> dict[str, list[dict]]:
    """Generate the five source tables, with about ``n_rows`` distinct rows per log."""
    rng = random.Random(seed)

    def choice_or_null(values: Sequence):
        return None if rng.random() < 0.04 else rng.choice(values)

    def random_timestamp() -> datetime | None:
        offset = timedelta(
            minutes=rng.choice(OFFSET_MINUTES), microseconds=rng.choice(OFFSET_MICROS)
        )
        return choice_or_null([anchor + offset for anchor in ANCHOR_TIMES])

    def random_skewed_id(max_id: int) -> int | None:
        return choice_or_null([1] * max_id + list(range(1, max_id + 1)))

    def add_micros(timestamp: datetime | None, micros: int | None) -> datetime | None:
        return (
            None
            if micros is None
            else (timestamp or ANCHOR_TIMES[0]) + timedelta(microseconds=micros)
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        complete_row = next(row for row in rows if None not in row.values())
        rows = (
            rows + rng.choices(rows, k=n_rows // 10) + [complete_row] * (n_rows // 10)
        )
        rng.shuffle(rows)
        return rows

    audit_rows, calls, statements = [], [], []
    for row_id in range(n_rows):
        audit_rows.append(
            {
                "audit_id": row_id,
                "query_id": random_skewed_id(16),
                "run_by": random_skewed_id(16),
                "time_of_exec": random_timestamp(),
                "time_to_finish": choice_or_null(DURATIONS_MS),
                "query_sql": choice_or_null(AUDIT_TEXTS),
                "logged_at": random_timestamp(),
            }
        )
        start_time = random_timestamp()
        calls.append(
            {
                "call_id": row_id,
                "user_id": random_skewed_id(16),
                "method": choice_or_null(["GET", "GET", "get", "POST"]),
                "url": choice_or_null(URLS),
                "call_start_time": start_time,
                "call_end_time": add_micros(
                    start_time,
                    90_000_000_000 if row_id == 7 else choice_or_null(DURATIONS_US),
                ),
                "logged_at": random_timestamp(),
            }
        )
        statements.append(
            {
                "start_time": random_timestamp(),
                "query_time": (
                    90_000_000_000 if row_id == 7 else choice_or_null(DURATIONS_US)
                ),
                "sql_text": choice_or_null(STATEMENT_TEXTS),
                "db": choice_or_null(["main", "main", "main", "Main", ""]),
                "lock_time": choice_or_null([0, 99_999, 100_000, 100_000]),
                "rows_sent": choice_or_null([0, 5]),
                "rows_examined": choice_or_null([0, 1_000, 7_000_000]),
            }
        )

    first_names = ["Ann", "Ann", "ann", "", "Ｚoë", "😀", None]
    last_names = ["Lee", "Lee", "O'<b>", None]
    titles = ["Stock", "Stock", 'A<B & "C"', "&amp;", "", None]
    return {
        "users": [
            {
                "user_id": user_id,
                "first_name": choice_or_null(first_names),
                "last_name": choice_or_null(last_names),
            }
            for user_id in [*range(1, 15), 20]
        ],
        "saved_queries": [
            {"query_id": query_id, "title": choice_or_null(titles)}
            for query_id in [*range(1, 15), 20]
        ],
        "query_audit": add_duplicates(audit_rows),
        "api_calls": add_duplicates(calls),
        "slow_log": add_duplicates(statements),
    }
