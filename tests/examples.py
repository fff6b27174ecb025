"""Hand-written synthetic logs around 2024-01-15, with one row for each reporting rule."""

from tests.support import at, records

NOON = at("15 12:00:00")

_AUDIT_ROWS = [
    (
        10,
        1,
        at("15 00:00:00"),
        2500,
        "select 1",
    ),  # inclusive start of the day; 2.5 s rounds to 3
    (10, 1, at("15 23:59:59"), 100, "select 1"),  # inclusive end of the day
    (10, 1, NOON, 100, "select 1"),
    (10, 2, NOON, 100, "select 1"),  # same name as user 1
    (10, 2, NOON, None, "select 1"),  # counted despite the null duration
    (20, 3, NOON, 1499, "select 1"),
    (20, 5, NOON, 400, "select 1"),  # a second user with a null name
    (
        20,
        4,
        NOON,
        499,
        "select 1 limit 0,101",
    ),  # does not match the pagination clause: no space
    (30, 4, NOON, None, "select 1"),
    (99, 4, NOON, 9000, "select 1"),  # a deleted query counts for its user only
    (10, 9, NOON, 9000, "select 1"),  # this row and all rows below are excluded
    (None, 4, NOON, 9000, "select 1"),
    (10, 4, at("15 23:59:59.5"), 9000, "select 1"),
    (10, 4, at("14 23:59:59"), 9000, "select 1"),
    (10, 4, at("16 00:00:00"), 9000, "select 1"),
    (10, 4, NOON, 9000, "select 1 LIMIT 0, 101"),
    (10, 4, NOON, 9000, "select 1 limit 0, 1010"),
    (10, 4, NOON, 9000, None),
]

EXAMPLE_TABLES = {
    "users": records(
        "user_id first_name last_name",
        (1, "Ann", "Lee"),
        (2, "Ann", "Lee"),
        (3, "Bo", None),
        (4, "Cy", "Diaz"),
        (5, None, "Eng"),
    ),
    "saved_queries": records(
        "query_id title", (10, "Stock"), (20, "A<B & C"), (30, None)
    ),
    "query_audit": records(
        "audit_id query_id run_by time_of_exec time_to_finish query_sql",
        *((audit_id, *row) for audit_id, row in enumerate(_AUDIT_ROWS)),
    ),
    "api_calls": records(
        "call_id user_id method url call_start_time call_end_time",
        (
            1,
            1,
            "GET",
            "/a",
            at("15 10:00:00.9"),
            at("15 10:00:02.1"),
        ),  # 1.2 s is shown as 1
        (2, 4, "POST", "/b", at("15 23:59:59"), at("16 00:00:09")),
        (3, 3, "GET", "/c", at("15 11:00:00"), None),
        (4, 1, "GET", "/d", at("15 12:00:02.1"), at("15 12:00:00.9")),
        (5, 9, "GET", "/e", NOON, at("15 13:00:00")),  # unknown user
        (
            6,
            1,
            "GET",
            "/f",
            at("14 23:59:00"),
            at("15 01:00:00"),
        ),  # started the day before
        (
            7,
            2,
            "PUT",
            "/g",
            at("15 13:00:00"),
            at("15 13:00:01.9"),
        ),  # ties with /a in whole seconds
    ),
    "slow_log": records(
        "start_time query_time sql_text db",
        (at("15 01:00:00"), 90_000_000_000, b"select 1", "app"),  # longer than a day
        (at("15 02:00:00"), 5_100_000, b"select 2", "app"),
        (
            at("15 03:00:00"),
            5_900_000,
            b"select sql_no_cache 3",
            "app",
        ),  # lowercase, so not a backup query
        (at("15 04:00:00"), 99_000_000, b"SELECT SQL_NO_CACHE 4", "app"),
        (at("15 05:00:00"), 99_000_000, b"SELECT SQL-NO-CACHE 5", "app"),
        (at("15 06:00:00"), 900_000, b"select a<b", None),
        (at("16 00:00:00"), 99_000_000, b"select 7", "app"),
        (None, 99_000_000, b"select \xff", "app"),
    ),
}
