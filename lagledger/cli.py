"""Command-line interface. Each job is a subcommand whose options are the job's keyword-only arguments."""

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import date
from pathlib import Path
from typing import Any, get_args, get_origin

from lagledger.jobs import Job, all_jobs
from lagledger.session import start_session
from lagledger.sources import Database, InZone, SourceError

# These options are required because their library defaults are only examples.
_REQUIRED_OPTIONS = {
    "link_base",
    "first_day",
    "last_day",
    "cutoffs",
    "offered",
    "rerun_limit",
}
# Help text for shared options. Job-specific options are documented in the job's docstring.
_OPTION_HELP = {
    "as_of": "the date of the run, like 2024-01-16",
    "link_base": "the address of the application's query screen, for links to saved queries",
    "output": "the folder for the job's files and tables",
    "limit": "the number of rows in each list",
    "paging_clause": "the text that marks a first-page fetch, which the reports don't count",
    "rows_per_run": "the number of audit rows that one run of a saved query logs",
    "fold_names": "merge user names that differ only in case, accents or spacing",
    "every": "keep running, and look for new files at this interval, like '1 minute'",
    "files_per_batch": "the most files to take in at once",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and either write its result to Parquet or print it."""
    options = vars(build_parser().parse_args(argv))
    job = all_jobs()[options.pop("job")]
    source_dir, db_config_path, result_path = (
        options.pop(name, None) for name in ("source", "database", "result")
    )
    source = source_dir or Database(
        **json.loads(db_config_path.read_text(encoding="utf-8"))
    )
    if zone := options.pop("zone", None):
        source = InZone(source, zone)

    try:
        result_df = job(start_session(), source, **options)
    except SourceError as error:
        raise SystemExit(f"lagledger: {error}") from error
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="lagledger", description="Reports and analytics over database logs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(all_jobs().items()):
        description = inspect.getdoc(job).replace("``", "`")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_source_options(subparser, job)
        subparser.add_argument(
            "--result",
            help="a new Parquet folder for the result; without it, rows are printed",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_build_option_kwargs(parameter),
                )
    return parser


def _add_source_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    source_group = subparser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", help="the folder that holds the Parquet tables"
    )
    if Database in get_args(inspect.signature(job).parameters["source"].annotation):
        source_group.add_argument(
            "--database", type=Path, help="a JSON file of JDBC connection settings"
        )
        subparser.add_argument(
            "--zone",
            help="the zone to report in, like Europe/Paris, if the source's times have one",
        )


def _build_option_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    value_type = (get_args(parameter.annotation) or (parameter.annotation,))[0]
    if value_type is bool:
        return {"action": "store_true", "help": _OPTION_HELP.get(parameter.name)}
    kwargs: dict[str, Any] = {
        "type": date.fromisoformat if value_type is date else value_type
    }
    if get_origin(parameter.annotation) is Sequence:
        kwargs["nargs"] = "*"
    if (
        parameter.name == "output"
        or parameter.name in _REQUIRED_OPTIONS
        and parameter.default is not None
    ):
        return {**kwargs, "required": True, "help": _OPTION_HELP.get(parameter.name)}
    default = date.today() if parameter.name == "as_of" else parameter.default
    default_help = "" if default is None else "(default: %(default)s)"
    return {
        **kwargs,
        "default": default,
        "help": f"{_OPTION_HELP.get(parameter.name, '')} {default_help}".strip()
        or None,
    }
