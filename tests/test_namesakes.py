"""Test matching of names that differ only in case, accents or whitespace. All names are fictional."""

import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from lagledger import cli
from lagledger.definitions import load_sql_definition
from lagledger.plans.reports import rankings, steps
from lagledger.plans.users.namesakes import match_namesake_accounts
from tests.support import (
    assert_matches_sql_definition,
    at,
    query_source,
    records,
    sorted_tuples,
    write_source,
)

USERS = [
    (1, "José", "Ruiz"),
    (2, "jose", "RUIZ"),
    (3, " José\t", "Ruiz "),
    (4, "Jo", "Weiß"),
    (5, "JO WEISS", ""),
    (6, "Søren", "Li"),  # The stroke is not a combining mark
    (7, "Soren", "Li"),
    (8, "Jo\xa0", "Weiss"),  # A non-breaking space is not ASCII whitespace
    (9, None, "Ruiz"),
    (10, None, "Ruiz"),
    (11, "", " "),
    (12, "́", ""),
]


@pytest.fixture(scope="module")
def spellings(tmp_path_factory):
    runs = [
        (2, 1000, "a"),
        (2, 4000, "a"),
        (3, 2000, "a"),
        (3, 9000, "a LIMIT 0, 101"),
        (6, 500, "a"),
        (7, 400, "a"),
    ]
    audit_rows = (
        (audit_id, 10, at("15 12:00"), *run) for audit_id, run in enumerate(runs)
    )
    return write_source(
        tmp_path_factory.mktemp("spellings"),
        users=records("user_id first_name last_name", *USERS),
        saved_queries=[{"query_id": 10, "title": "Stock"}],
        query_audit=records(
            "audit_id query_id time_of_exec run_by time_to_finish query_sql",
            *audit_rows,
        ),
    )


def rows_of(source_dir, sql: str) -> list[tuple]:
    return sorted_tuples(query_source(source_dir, sql))


def groups_by_brute_force(source_dir) -> dict[int, list[tuple]]:
    """Map each user ID to the (ID, name) pairs that share its normalized name, sorted by ID."""
    groups = defaultdict(list)
    for user_id, name in rows_of(
        source_dir, "SELECT user_id, first_name || ' ' || last_name FROM users"
    ):
        unaccented = [
            char
            for char in unicodedata.normalize("NFD", name or "")
            if unicodedata.category(char) != "Mn"
        ]
        groups[
            tuple(re.findall(r"[^ \t-\r]+", "".join(unaccented).upper())) or user_id
        ].append((user_id, name))
    return {user_id: group for group in groups.values() for user_id, _ in group}


def get_counted_runs(source_dir) -> list[tuple]:
    return rows_of(
        source_dir,
        f"SELECT run_by, query_id, time_to_finish FROM ({load_sql_definition('counted_audit_rows')})",
    )


def test_account_matching_ignores_case_accents_and_whitespace(spark, spellings):
    assert sorted_tuples(match_namesake_accounts(spark, spellings)) == [
        (1, "José Ruiz", 1, "José Ruiz", 3, 0, 3),
        (2, "jose RUIZ", 1, "José Ruiz", 3, 2, 3),
        (3, " José\t Ruiz ", 1, "José Ruiz", 3, 1, 3),
        (4, "Jo Weiß", 4, "Jo Weiß", 2, 0, 0),
        (5, "JO WEISS ", 4, "Jo Weiß", 2, 0, 0),
    ]


def test_report_name_folding_is_opt_in_and_shows_first_account_name(
    spark, spellings, tmp_path
):
    assert_matches_sql_definition(
        rankings.most_run_saved_queries(spark, spellings),
        "most_run_saved_queries",
        spellings,
    )
    folded_df = rankings.most_run_saved_queries(
        spark, spellings, fold_names=True
    ).select("rank", "name", "count")
    assert sorted_tuples(folded_df) == [
        (1, "José Ruiz", 2),
        (2, "Soren Li", 1),
        (3, "Søren Li", 1),
    ]
    assert sorted_tuples(
        steps.longest_run_by_query_and_name(spark, spellings, fold_names=True)
    )[0][2:] == ("José Ruiz", 4000)

    options = f"--as-of 2024-01-16 --link-base https://h.example --fold-names --output {tmp_path}"
    cli.main(f"daily_digest --source {spellings} {options}".split())
    assert (
        "<td>José Ruiz</td><td>4</td>"
        in (tmp_path / "slowest_running_queries.html").read_text()
    )
    assert (
        "<td>jose RUIZ</td><td>2</td>"
        in (tmp_path / "users_running_most_queries.html").read_text()
    )


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize("logs", ["sample_logs", "awkward_logs", "empty_logs"])
def test_name_groups_and_query_usage_match_brute_force(spark, request, logs):
    source_dir = request.getfixturevalue(logs)
    groups = groups_by_brute_force(source_dir)
    runs = get_counted_runs(source_dir)
    n_rows = Counter(run_by for run_by, *_ in runs)
    assert sorted_tuples(match_namesake_accounts(spark, source_dir)) == sorted(
        (
            user_id,
            dict(group)[user_id],
            *group[0],
            len(group),
            n_rows[user_id],
            sum(n_rows[uid] for uid, _ in group),
        )
        for user_id, group in groups.items()
        if len(group) > 1
    )

    titles = dict(rows_of(source_dir, "FROM saved_queries"))
    durations = defaultdict(list)
    for run_by, query_id, duration_ms in runs:
        if run_by in groups and query_id in titles:
            durations[query_id, titles[query_id], groups[run_by][0][1]].append(
                duration_ms
            )
    assert Counter(
        sorted_tuples(steps.query_use_by_folded_name(spark, source_dir))
    ) == Counter(
        (*key, len(values), max((ms for ms in values if ms is not None), default=None))
        for key, values in durations.items()
    )
