"""Tests for the command-line interface."""

import json
from datetime import date

import pytest

from lagledger import cli
from lagledger.jobs import all_jobs
from lagledger.sources import Database
from tests.support import sorted_tuples

pytestmark = pytest.mark.usefixtures("spark")


def test_every_job_has_a_subcommand_with_help(capsys):
    parser = cli.build_parser()
    for name in all_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--source" in capsys.readouterr().out


def test_passes_options_to_job_and_writes_result(spark, example_logs, tmp_path):
    options = (
        f"--as-of 2024-01-16 --limit 2 --output {tmp_path} --result {tmp_path}/rows"
    )
    cli.main(f"most_active_users --source {example_logs} {options}".split())
    assert sorted_tuples(spark.read.parquet(f"{tmp_path}/rows")) == [
        (1, "Ann Lee", 3),
        (2, "Cy Diaz", 3),
    ]
    assert (tmp_path / "users_running_most_queries.html").exists()


def test_prints_rows_when_result_path_is_omitted(example_logs, capsys):
    cli.main(["user_full_names", "--source", str(example_logs)])
    assert "Cy Diaz" in capsys.readouterr().out


def test_missing_source_exits_with_error_message(tmp_path):
    with pytest.raises(SystemExit, match="lagledger: users was not found"):
        cli.main(["user_full_names", "--source", str(tmp_path)])


def test_reports_default_to_today_and_require_link_base(capsys):
    arguments = ["daily_digest", "--source", "in", "--output", "out"]
    assert (
        cli.build_parser()
        .parse_args([*arguments, "--link-base", "https://h.example"])
        .as_of
        == date.today()
    )
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert "--link-base" in capsys.readouterr().err


def test_loads_database_settings_from_json_file(spark, tmp_path, monkeypatch):
    settings = {"url": "jdbc:mysql://db.example/lab", "connections": 2}
    queried_databases = []

    def fake_read(database: Database, _, table, *days):
        queried_databases.append(database)
        return spark.createDataFrame([], table.schema)

    monkeypatch.setattr(Database, "read", fake_read)
    (tmp_path / "database.json").write_text(json.dumps(settings))
    cli.main(["user_full_names", "--database", str(tmp_path / "database.json")])
    assert queried_databases == [Database(**settings)]
