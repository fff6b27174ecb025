"""Daily digest that combines the five standard reports into one HTML page."""

from collections import Counter
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    element_at,
    explode,
    format_string,
    lit,
    sequence,
)

from lagledger.defaults import AS_OF, LINK_BASE
from lagledger.files import SharedPath
from lagledger.functions.markup import anchor, wrap_in_tag, escape_html, concat_in_order
from lagledger.functions.numbers import ROWS_PER_RUN
from lagledger.functions.statements import FIRST_PAGE_CLAUSE
from lagledger.functions.urls import normalize_url
from lagledger.operators.grids import build_date_spine
from lagledger.operators.presentation import (
    TABLE_END,
    render_html_rows,
    format_for_display,
    render_table_header,
)
from lagledger.plans.reports.standard import REPORTS, Report, standard_reports
from lagledger.sinks.scratch import Output, checkpoint, materialize, output_folder
from lagledger.sources import Logs, Source
from lagledger.sources.schemas import QUERY_AUDIT

DIGEST_FILE = "digest.html"

_PAGE_TEMPLATE = (
    '<!DOCTYPE html><html><head><meta charset="utf-8"><title>Slow query report for {day}</title></head>'
    "<body><p>Server: {server}</p>{sections}</body></html>"
)


def daily_digest(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    link_base: str = LINK_BASE,
    paging_clause: str = FIRST_PAGE_CLAUSE,
    rows_per_run: int = ROWS_PER_RUN,
    fold_names: bool = False,
    output: Output = None,
) -> DataFrame:
    """Run the five reports on yesterday's logs and write one HTML file per report, plus the digest page.

    Returns the digest's five sections. All reports are computed before the first file is written, so a
    failed report raises and leaves the existing files unchanged.
    """
    logs = Logs.of_day_before(spark, source, as_of)
    sections = checkpoint(
        digest_sections(
            logs, link_base, standard_reports(paging_clause, rows_per_run, fold_names)
        )
    )
    write_digest_files(sections.collect(), output_folder(spark, output))
    return sections.select("report_date", "section_no", "title", "html")


def daily_top_k(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    limit: int | None = None,
    paging_clause: str = FIRST_PAGE_CLAUSE,
    rows_per_run: int = ROWS_PER_RUN,
    fold_names: bool = False,
) -> DataFrame:
    """Union all five reports for each day in the full history or a date range, filling missing columns with null."""
    logs = Logs.for_reports(spark, source, first_day, last_day)
    ranked_dfs = rank_all_reports(
        logs, standard_reports(paging_clause, rows_per_run, fold_names), limit
    )
    labeled_dfs = (
        df.select(lit(report.name).alias("report"), "*")
        for report, df in zip(REPORTS, ranked_dfs)
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labeled_dfs,
    )


def rank_all_reports(
    logs: Logs, reports: Sequence[Report], limit: int | None = None
) -> list[DataFrame]:
    """Return each standard report's ranked rows. The three audit log reports share a single scan."""
    ((shared_scan, _),) = Counter(report.scan for report in reports).most_common(1)
    totals = materialize(shared_scan(logs))
    # Substitute the totals for the audit log so that salted joins detect hot keys from the aggregated rows.
    aggregated_logs = logs.with_rows(QUERY_AUDIT, totals)
    return [
        report.rank(
            aggregated_logs, limit, totals if report.scan is shared_scan else None
        )
        for report in reports
    ]


def digest_sections(
    logs: Logs, link_base: str, reports: Sequence[Report] = REPORTS
) -> DataFrame:
    """Build the five digest sections for each day in ``logs``. An empty report keeps its heading and header row.

    ``table`` is the report's HTML table, ``html`` is the full section and ``report_rows`` is the row count.
    ``server`` is a link to the application.
    """
    if not link_base:
        raise ValueError(
            "a digest needs the link base: the address of the application's query screen"
        )
    logs.check_all_tables()
    key_cols = ["report_date", "rank"]
    section_numbers = explode(sequence(lit(1), lit(len(reports))))
    date_spine = logs.days.rows_of(
        build_date_spine(logs.spark, logs.days.first, logs.days.last, "report_date"),
        "report_date",
    )
    section_rows = date_spine.withColumn("section_no", section_numbers)
    table_headers = []
    for section_no, (report, ranked_df) in enumerate(
        zip(reports, rank_all_reports(logs, reports)), start=1
    ):
        display_df = format_for_display(ranked_df, link_base, report.hidden, key_cols)
        table_headers.append(
            render_table_header(
                name for name in display_df.columns if name not in key_cols
            )
        )
        html_rows = render_html_rows(display_df, key_cols).withColumn(
            "section_no", lit(section_no)
        )
        section_rows = section_rows.unionByName(html_rows, allowMissingColumns=True)

    def get_section_value(values: list[str]) -> Column:
        return element_at(lit(values), col("section_no"))

    body = concat_in_order(col("rank"), col("html"))
    sections = section_rows.groupBy("report_date", "section_no").agg(
        get_section_value([report.title for report in reports]).alias("title"),
        count("rank").alias("report_rows"),
        concat(get_section_value(table_headers), body, lit(TABLE_END)).alias("table"),
    )
    heading = wrap_in_tag("h3", escape_html(col("title")))
    server_url = normalize_url(lit(link_base))
    return sections.withColumns(
        {
            "html": concat(heading, "table", lit("<br>")),
            "server": anchor(server_url, server_url),
        }
    )


def render_digest_pages(sections: DataFrame) -> DataFrame:
    """Render one ``html`` page per ``report_date`` from the output of :func:`digest_sections`."""
    body = concat_in_order(col("section_no"), col("html"))
    template = _PAGE_TEMPLATE.format(day="%s", server="%s", sections="%s")
    page = format_string(
        template, col("report_date").cast("string"), F.min("server"), body
    )
    return sections.groupBy("report_date").agg(page.alias("html"))


def write_digest_files(sections: Sequence[Row], output_dir: SharedPath) -> None:
    """Write one file per report from a single day's :func:`digest_sections`, then write the digest page last."""
    sections = sorted(sections, key=lambda section: section.section_no)
    for report, section in zip(REPORTS, sections, strict=True):
        (output_dir / report.file_name).write_text(section.table)
    first = sections[0]
    body = "".join(section.html for section in sections)
    (output_dir / DIGEST_FILE).write_text(
        _PAGE_TEMPLATE.format(day=first.report_date, server=first.server, sections=body)
    )
