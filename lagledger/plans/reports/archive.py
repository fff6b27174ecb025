"""Publish daily reports as a browsable archive of HTML files."""

import re
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    concat_ws,
    element_at,
    lit,
    regexp_count,
    substring_index,
)

from lagledger.defaults import DAY_AFTER_HISTORY, HISTORY_FIRST_DAY, LINK_BASE
from lagledger.files import SharedPath
from lagledger.functions.numbers import ROWS_PER_RUN
from lagledger.functions.statements import FIRST_PAGE_CLAUSE
from lagledger.operators.grids import split_into_consecutive_runs, days_between
from lagledger.operators.presentation import TABLE_END, header, render_table_header
from lagledger.plans.reports.digest import (
    DIGEST_FILE,
    render_digest_pages,
    digest_sections,
)
from lagledger.plans.reports.rankings import DATABASE_COLUMNS, render_html_tables
from lagledger.plans.reports.standard import REPORTS, standard_reports
from lagledger.sinks.html import file_name, read_html_files, write_html_files
from lagledger.sinks.scratch import (
    Output,
    materialize,
    output_folder,
    short_lived_tables,
)
from lagledger.sources import Logs, Source

INDEX_FILE = "index.html"
DATABASES_FOLDER = "databases"

_REPORT_FILES = [report.file_name for report in REPORTS]
_INDEX_TEMPLATE = (
    '<!DOCTYPE html><html><head><meta charset="utf-8"><title>Slow query reports</title></head>'
    "<body><h3>Slow query reports</h3><ul>{days}</ul></body></html>"
)


def publish_report_archive(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = HISTORY_FIRST_DAY,
    last_day: date = DAY_AFTER_HISTORY,
    link_base: str = LINK_BASE,
    paging_clause: str = FIRST_PAGE_CLAUSE,
    rows_per_run: int = ROWS_PER_RUN,
    fold_names: bool = False,
    days_per_pass: int = 92,
    output: Output = None,
) -> DataFrame:
    """Write one folder per day with its five reports and digest page, plus an index of all archived days.

    Republishing a day overwrites only that day's files. Each log scan covers a batch of up to ``days_per_pass``
    days, and nothing is published until all reports in the batch are complete. Returns the report files for the
    date range, read back from the archive with their ``path``.
    """
    archive = output_folder(spark, output)
    days = days_between(first_day, last_day)
    reports = standard_reports(paging_clause, rows_per_run, fold_names)
    for batch_days in split_into_consecutive_runs(days, days_per_pass):
        logs = Logs.for_reports(spark, source, batch_days[0], batch_days[-1])
        with short_lived_tables(spark):
            sections = materialize(digest_sections(logs, link_base, reports))
            path = _daily_report_path(element_at(lit(_REPORT_FILES), col("section_no")))
            write_html_files(sections.select(path, col("table").alias("html")), archive)
            write_html_files(
                render_digest_pages(sections).select(
                    _daily_report_path(lit(DIGEST_FILE)), "html"
                ),
                archive,
            )
        _write_index(archive)
    return _read_reports(archive, days)


def publish_database_tables(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = HISTORY_FIRST_DAY,
    last_day: date = DAY_AFTER_HISTORY,
    limit: int = 5,
    output: Output = None,
) -> DataFrame:
    """Write the slowest statements per database and day to ``<output>/databases/<day>/<database>.html``.

    Republishing a day overwrites only that day's files. If a database no longer has statements on that day, its
    file is overwritten with an empty table. Returns the days and databases that have statements, with each file's
    ``path`` and the ``html`` read back from it.
    """
    folder = output_folder(spark, output) / DATABASES_FOLDER
    days = list(map(str, days_between(first_day, last_day)))
    tables = render_html_tables(
        spark, source, first_day=first_day, last_day=last_day, limit=limit
    )
    tables = materialize(
        tables.select(
            "*", _daily_report_path(concat(file_name(col("db")), lit(".html")))
        )
    )
    stale_files = read_html_files(folder, days).join(tables, "path", "left_anti")
    empty_tables = stale_files.withColumn(
        "html", lit(render_table_header(map(header, DATABASE_COLUMNS)) + TABLE_END)
    )
    write_html_files(tables.select("path", "html").unionByName(empty_tables), folder)
    published_files = read_html_files(folder, days).hint("merge")
    return (
        tables.drop("html")
        .join(published_files, "path")
        .select("report_date", "db", "path", "html")
    )


def _daily_report_path(name: Column) -> Column:
    return concat_ws("/", "report_date", name).alias("path")


def _write_index(archive: SharedPath) -> None:
    folders = (
        name
        for name in archive.list_names()
        if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", name)
    )
    days = sorted(
        (day for day in folders if (archive / day / DIGEST_FILE).exists()), reverse=True
    )
    links = "".join(f'<li><a href="{day}/{DIGEST_FILE}">{day}</a></li>' for day in days)
    (archive / INDEX_FILE).write_text(_INDEX_TEMPLATE.format(days=links))


def _read_reports(archive: SharedPath, days: list[date]) -> DataFrame:
    return read_html_files(
        archive, list(map(str, days)), f"{{{','.join(_REPORT_FILES)}}}"
    ).select(
        substring_index("path", "/", 1).cast("date").alias("report_date"),
        array_position(lit(_REPORT_FILES), substring_index("path", "/", -1))
        .cast("int")
        .alias("section_no"),
        "path",
        regexp_count("html", lit("<tr><td>")).cast("long").alias("report_rows"),
        "html",
    )
