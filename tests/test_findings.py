"""Tests that the exploratory analyses detect patterns injected into synthetic logs, with no false positives."""

from collections import Counter

import pytest

from lagledger.definitions import load_sql_definition
from lagledger.models.families import statement_families
from lagledger.models.unusual_days import unusual_user_days
from lagledger.plans.statements.indexes import suggest_indexes
from lagledger.plans.system.slowdowns import BACKUP_LABEL, explain_slowdowns
from tests.support import at, query_source, records, sorted_tuples, write_source

USERS = records(
    "user_id first_name last_name",
    (1, "Ann", "Lee"),
    (2, "Cy", "Diaz"),
    (3, "Sync", None),
    (4, "Di", "New"),
)


def numbered(id_column: str, rows: list[dict]) -> list[dict]:
    return [{id_column: row_id, **row} for row_id, row in enumerate([*rows, {}])]


def test_potential_time_savings_are_split_across_index_candidates(spark, tmp_path):
    statements = records(
        "sql_text query_time lock_time",
        (
            b"select * from kits a join lots b on b.kit_id = a.id where a.site = 1",
            600,
            0,
        ),
        (b"SELECT * FROM `kits` WHERE site = 22", 100, None),
        (b"delete from kits where site < 5 and id = 3", 50, 0),
        (b"update lots set n = 1 where owner = 'a'", 9_000, 8_990),
        (b"SELECT SQL_NO_CACHE * from lots where made > 1", 9_000, 0),
        (b"select 1 from lots where made > 1 /* \xff", None, None),
        (b"commit", 9_000, 0),
        (None, 9_000, 0),
    )
    source = write_source(tmp_path, slow_log=statements)
    assert sorted_tuples(
        suggest_indexes(spark, source).drop("rows_examined", "rows_sent")
    ) == [
        (1, "kits", "site", 450, 3, 2, 1, 0, 18_000),
        (2, "lots", "kit_id", 300, 1, 0, 0, 1, 18_000),
        (3, "lots", "owner", 10, 1, 1, 0, 0, 18_000),
        (4, "lots", "made", 0, 1, 0, 1, 0, 18_000),
    ]
    assert sorted_tuples(suggest_indexes(spark, source, indexed=["kits.site"]))[0][
        :4
    ] == (1, "kits", "id", 350)


def test_attributes_slowdown_to_root_causes_and_ignores_high_volume_hour(
    spark, tmp_path
):
    audit, calls, statements = [], [], []
    for day in range(10, 20):
        for hour in (9, 10, 11):
            time = at(f"{day} {hour:02}:30")
            latency_factor = 100 if (day, hour) == (15, 10) else 1
            for _ in range(100 if (day, hour) == (12, 9) else 5):
                audit += [
                    (7, 1, time, 200 * latency_factor),
                    (8, 2, time, 5_000),
                    (None, None, time, None),
                ]
                calls += [
                    (
                        2,
                        "GET",
                        f"/kits/{day}",
                        time,
                        time.replace(second=min(latency_factor, 59)),
                    )
                ]
                statements += [
                    (
                        time,
                        1_000_000 * latency_factor,
                        f"select {day} from kits".encode(),
                    )
                ]
    source = write_source(
        tmp_path,
        users=USERS,
        saved_queries=records("query_id title", (7, "Stock")),
        query_audit=numbered(
            "audit_id", records("query_id run_by time_of_exec time_to_finish", *audit)
        ),
        api_calls=numbered(
            "call_id",
            records("user_id method url call_start_time call_end_time", *calls),
        ),
        slow_log=[*records("start_time query_time sql_text", *statements), {}],
    )
    causes_df = explain_slowdowns(spark, source)
    assert set(sorted_tuples(causes_df.select("hour_start", "recurring"))) == {
        (at("15 10:00"), False)
    }
    assert sorted_tuples(
        causes_df.filter("rank = 1 AND share > 0.9").select(
            "table_name", "dimension", "label"
        )
    ) == [
        ("api_calls", "endpoint", "GET /kits/{id}"),
        ("api_calls", "user", "Cy Diaz"),
        ("query_audit", "saved_query", "Stock"),
        ("query_audit", "user", "Ann Lee"),
        ("slow_log", "alongside", "select ? from kits"),
        ("slow_log", "statement", "select ? from kits"),
    ]


def test_attributes_recurring_api_slowdown_to_nightly_backup(spark, tmp_path):
    calls, statements = [], []
    for day in range(10, 20):
        for hour in range(24):
            time = at(f"{day} {hour:02}:10")
            calls += [
                (
                    "/kits",
                    time,
                    time.replace(microsecond=400_000 if hour == 2 else 200_000),
                )
            ] * 30
            statements.append((time, 2_000_000, b"select 1 from kits"))
        statements.append(
            (at(f"{day} 01:55"), 3_000_000_000, b"SELECT SQL_NO_CACHE * FROM kits")
        )
    source = write_source(
        tmp_path,
        api_calls=numbered(
            "call_id", records("url call_start_time call_end_time", *calls)
        ),
        slow_log=records("start_time query_time sql_text", *statements),
    )
    df = (
        explain_slowdowns(spark, source)
        .filter("dimension = 'alongside'")
        .select("hour_start", "recurring", "label")
    )
    assert sorted_tuples(df) == [
        (at(f"{day} 02:00"), True, BACKUP_LABEL) for day in range(10, 20)
    ]


def test_flags_spike_on_low_volume_account_but_not_single_timeout(spark, tmp_path):
    runs = [
        (user, at(f"{day} 12:00"), 1000)
        for user in (1, 2, 3)
        for day in range(10, 30)
        for _ in range(2)
    ]
    runs += (
        [(1, at("15 13:00"), 0)] * 13
        + [(2, at("16 13:00"), 600_000)]
        + [(3, at("17 13:00"), 10_000)] * 50
    )
    rows = numbered("audit_id", records("run_by time_of_exec time_to_finish", *runs))
    df = unusual_user_days(spark, write_source(tmp_path, users=USERS, query_audit=rows))
    assert sorted_tuples(df.select("user_id", "measure", "observed")) == [
        (1, "audit_rows", 15),
        (3, "query_seconds", 502),
    ]


def test_flags_daily_call_spike_but_not_steady_high_volume_account(spark, tmp_path):
    daily_counts = {
        (user, day): 5 + day % 3 for user in (1, 2) for day in range(10, 30)
    }
    daily_counts |= {(3, day): 300 + day for day in range(10, 16)}
    daily_counts |= {(1, 17): 300, (2, 18): 30, (4, 20): 5_000, (99, 20): 5_000}
    calls = [
        (user, *[at(f"{day} 12:00")] * 2)
        for (user, day), count in daily_counts.items()
        for _ in range(count)
    ]
    rows = numbered("call_id", records("user_id call_start_time call_end_time", *calls))

    df = unusual_user_days(spark, write_source(tmp_path, users=USERS, api_calls=rows))
    assert sorted_tuples(df.select("name", "measure", "observed", "compared_with")) == [
        ("Ann Lee", "calls", 300, "own days"),
        ("Cy Diaz", "calls", 30, "own days"),
        ("Di New", "calls", 5_000, "all accounts"),
    ]


def test_groups_statement_variants_into_family_headed_by_most_expensive_shape(
    spark, tmp_path
):
    join = "from kits a join lots b on b.kit_id = a.id"
    families = [
        [
            f"select a.x {join} where a.site = ?",
            f"select a.y, b.z {join} where a.site = ? order by a.id",
            f"select a.x {join} where a.site = ? and a.made > ?",
            f"select a.x {join} join bins c on c.lot_id = b.id where a.site = ?",
        ],
        ["select a.x from kits a join owners b on b.name = a.owner where b.team = ?"],
        [
            "update kits set x = ? where site = ?",
            "update kits set y = ? where site = ?",
        ],
        ["commit"],
        [
            "select t?.x from bins t? where t?.site = ?",
            "select t?.y from bins t? where t?.site = ?",
        ],
        ["select t?.x from bins t? where t?.owner = ?"],
        [""],
    ]
    shapes = [shape for family in families for shape in family]
    statements = [
        (shape.replace("?", str(n % 2 + 1)).encode(), 100 - n)
        for n, shape in enumerate(shapes)
    ]
    df = statement_families(
        spark,
        write_source(tmp_path, slow_log=records("sql_text query_time", *statements)),
    )
    assert sorted_tuples(df.select("shape", "family_head", "family_shapes")) == sorted(
        (shape, family[0], len(family)) for family in families for shape in family
    )


@pytest.mark.usefixtures("spread_out")
def test_each_shape_belongs_to_one_family_regardless_of_select_list(spark, sample_logs):
    result = statement_families(spark, sample_logs).toArrow()
    profile = query_source(sample_logs, load_sql_definition("statement_shape_profile"))
    assert sorted_tuples(result.select(["shape", "statements"])) == sorted_tuples(
        profile.select(["shape", "statements"])
    )
    sizes = Counter(result["family_id"].to_pylist())
    assert dict(sorted_tuples(result.select(["family_id", "family_shapes"]))) == sizes

    selects = [
        row
        for row in sorted_tuples(result.select(["shape", "family_id"]))
        if row[0].startswith("select")
    ]
    without_select_list = {
        (shape.partition(" from ")[2], family)
        for shape, family in selects
        if " from " in shape
    }
    assert len(without_select_list) == len(dict(without_select_list)) < len(selects)
