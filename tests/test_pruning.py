"""Test that custom query predicates prune date partitions without changing the results."""

from datetime import date
from pathlib import Path

import pytest

from lagledger.plans.reports.custom import AD_HOC_QUERIES_BY_USER, plan_query, run_sql
from lagledger.plans.storage.loading import scan_log_table
from lagledger.sources import TABLES, Logs
from tests.support import at, records, sorted_tuples, write_source

AS_OF = date(2024, 1, 16)
ALL_DAYS = [13, 14, 15, 16, 17, None]
AUDIT_QUERY = "SELECT audit_id FROM query_audit"

CONDITIONS = {
    "time_of_exec >= '2024-01-15' AND time_of_exec < '2024-01-16'": [15],
    "time_of_exec BETWEEN '2024-01-15' AND '2024-01-16'": [15, 16],
    "time_of_exec BETWEEN TIMESTAMP '2024-01-15 00:00:00' AND TIMESTAMP '2024-01-15 23:59:59'": [
        15
    ],
    "time_of_exec >= date(now() - INTERVAL 1 DAY) + INTERVAL 0 SECOND": [],
    "date(time_of_exec) = date_sub(:as_of, 1)": [15],
    "to_date(time_of_exec) <=> :as_of": [16],
    "date_trunc('DAY', time_of_exec) = '2024-01-15'": [15],
    "date_trunc('day', time_of_exec) < :as_of": [13, 14, 15],
    "date_trunc('week', time_of_exec) = '2024-01-15'": ALL_DAYS,
    "date(time_of_exec) IN (:as_of, :as_of - 3) AND (date(time_of_exec) < :as_of OR time_of_exec > :as_of)": [
        13,
        16,
    ],
    "date(time_of_exec) > '2024-01-15'": [16, 17],
    ":as_of > time_of_exec": [13, 14, 15],
    "time_of_exec > '2024-01-15 23:59:59.999999'": [16, 17],
    "NOT (time_of_exec < '2024-01-17' OR run_by = 9)": [17],
    "date(time_of_exec) IN (DATE '2024-01-14', DATE '2024-01-15')": [14, 15],
    f"date(time_of_exec) IN ({', '.join(f'date_add(:as_of, {days})' for days in range(20))})": [
        16,
        17,
    ],
    "date(time_of_exec) = '2024-01-13' AND run_by = 1 OR time_of_exec = '2024-01-14'": [
        13,
        14,
    ],
    "time_of_exec > current_date() - INTERVAL 1 DAY": [],
    "time_of_exec > '2024-01-16' AND time_of_exec < '2024-01-15'": [],
    "time_of_exec BETWEEN '2024-01-17' AND '9999-12-31 23:59:59'": [17],
    "date(time_of_exec) = '2024-01-15' OR run_by = 1": ALL_DAYS,
    "date(time_of_exec) = '2024-01-15' OR time_of_exec IS NULL": ALL_DAYS,
    "date(time_of_exec) != '2024-01-15'": ALL_DAYS,
    "date(logged_at) = '2024-01-15'": ALL_DAYS,
    "time_of_exec < logged_at": ALL_DAYS,
    "day(time_of_exec) = 15": ALL_DAYS,
    "time_of_exec + INTERVAL 1 DAY < '2024-01-15'": ALL_DAYS,
    "datediff(:as_of, time_of_exec) = 1": [15],
    "datediff(:as_of, time_of_exec) < 2": [15, 16, 17],
    "year(time_of_exec) = 2024 AND month(time_of_exec) = 1 AND day(time_of_exec) IN (14, 17)": [
        14,
        17,
    ],
    "year(time_of_exec) = 2023": [],
    "extract(YEAR FROM time_of_exec) = 2024 AND weekofyear(time_of_exec) = 2 AND run_by = 1": [
        13,
        14,
    ],
    "weekday(time_of_exec) < 2 AND time_of_exec BETWEEN '2024-01-01' AND '2024-02-01'": [
        15,
        16,
    ],
    "trunc(time_of_exec, 'week') = '2024-01-15' AND hour(time_of_exec) = 23": [
        15,
        16,
        17,
    ],
    "coalesce(date(time_of_exec), :as_of) = :as_of": ALL_DAYS,
    "year(time_of_exec) IS NULL": ALL_DAYS,
    "datediff(:as_of, time_of_exec) = run_by": ALL_DAYS,
    "datediff(:as_of, time_of_exec) = (SELECT max(user_id) FROM users)": ALL_DAYS,
    "30 / datediff(time_of_exec, '2023-12-16') = 1": ALL_DAYS,
}
QUERIES = {
    **{
        f"{AUDIT_QUERY} WHERE {condition}": days
        for condition, days in CONDITIONS.items()
    },
    AD_HOC_QUERIES_BY_USER: [15],
    "WITH own AS (SELECT date(time_of_exec) AS day FROM query_audit) SELECT * FROM own WHERE day = :as_of": [
        16
    ],
    f"{AUDIT_QUERY} JOIN slow_log ON time_of_exec = start_time WHERE start_time >= '2024-01-17'": [
        17
    ],
    f"{AUDIT_QUERY} LEFT JOIN users ON run_by = user_id AND date(time_of_exec) = :as_of": ALL_DAYS,
    f"{AUDIT_QUERY} WHERE time_of_exec = :as_of AND audit_id - 4 IN ({AUDIT_QUERY} WHERE time_of_exec = '2024-01-14')": [
        14,
        16,
    ],
    f"{AUDIT_QUERY} WHERE date(time_of_exec) = :as_of AND audit_id > (SELECT avg(audit_id) FROM query_audit)": ALL_DAYS,
    "SELECT * FROM (SELECT *, rank() OVER (ORDER BY audit_id) FROM query_audit) WHERE time_of_exec > :as_of": ALL_DAYS,
    "SELECT * FROM (SELECT * FROM query_audit ORDER BY audit_id LIMIT 5) WHERE time_of_exec > '2024-01-14'": ALL_DAYS,
    "SELECT * FROM (SELECT logged_at AS time_of_exec FROM query_audit) WHERE date(time_of_exec) = '2024-01-15'": ALL_DAYS,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    """Write a source with rows at the start and end of each of five days and load it into partitioned tables."""
    timestamps = [
        *(
            at(f"{day} {time_of_day}")
            for day in ALL_DAYS[:-1]
            for time_of_day in ("00:00", "23:59:59.999999")
        ),
        None,
    ]
    audit_rows = (
        (audit_id, 1, ts, at("15 12:00")) for audit_id, ts in enumerate(timestamps)
    )
    folder = write_source(
        tmp_path_factory.mktemp("pruning"),
        query_audit=records("audit_id run_by time_of_exec logged_at", *audit_rows),
        slow_log=[{"start_time": ts} for ts in timestamps],
        users=[{"user_id": 1}],
    )
    scan_log_table(spark, folder, output=folder)
    return folder


@pytest.fixture(scope="module")
def unpruned(spark, folder):
    session = spark.newSession()
    for table in TABLES:
        Logs(session, folder).read(table).createTempView(table.name)
    return session


@pytest.mark.parametrize("sql", QUERIES)
def test_query_prunes_partitions_without_changing_results(spark, folder, unpruned, sql):
    pruned_df = plan_query(sql, Logs(spark, folder / "tables"), AS_OF)
    assert sorted_tuples(pruned_df) == sorted_tuples(
        unpruned.sql(sql, args={"as_of": AS_OF})
    )
    scanned_days = {
        Path(file).parent.name[-2:]
        for file in pruned_df.inputFiles()
        if "query_audit" in file
    }
    assert [
        int(day) if day.isdigit() else None for day in sorted(scanned_days)
    ] == QUERIES[sql]


@pytest.mark.parametrize(
    "ending", ["; -- all", " -- it's all;\n;", "; /* one; */ ;\n", " /* ' */"]
)
def test_query_allows_trailing_comments_and_semicolons(spark, folder, ending):
    sql = f"SELECT count(*) AS `n; --`, '\\'; -- x' AS text FROM users{ending}"
    assert sorted_tuples(run_sql(spark, folder, sql=sql)) == [(1, "'; -- x")]
