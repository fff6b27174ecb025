"""Format results for display: links, headers, time formats and HTML tables.

Transformations are driven by column name, so they work on any result, including an administrator's custom SQL.
If a column name is duplicated, the first occurrence is linked.
"""

import logging
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, when
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from lagledger.functions.markup import (
    anchor,
    wrap_in_tag,
    escape_html,
    escape_label,
    concat_in_order,
)
from lagledger.functions.text import decode_utf8
from lagledger.functions.times import display_time
from lagledger.functions.urls import saved_query_url

logger = logging.getLogger(__name__)

# Candidate column names for a saved query's title, in order of preference.
TITLE_COLUMNS = ("title", "Query Name")
# Header substrings to expand for display.
HEADER_REPLACEMENTS = {
    "Time Taken": "Time Taken (in seconds)",
    "Cnt": "Number of Queries",
}
# Headers of the columns to format as timestamps.
TIME_HEADERS = ("Date", "Call Start Time", "Call End Time", "Start Time")

TABLE_END = "</tbody></table>"

# Column metadata key marking values that are already HTML and must not be escaped again.
_MARKUP_METADATA_KEY = "markup"


def link_titles(rows: DataFrame, link_base: str) -> DataFrame:
    """Convert the title column to an HTML link to the saved query, or to escaped text where the id is null.

    A result without ``query_id`` or without a title column is returned unchanged.
    """
    title_column = next((name for name in TITLE_COLUMNS if name in rows.columns), None)
    if title_column is None or "query_id" not in rows.columns:
        return rows
    positional_df, columns = _with_positional_names(rows)
    idx = rows.columns.index(title_column)
    link = anchor(
        saved_query_url(columns[rows.columns.index("query_id")], link_base),
        decode_utf8(columns[idx]),
    )
    columns[idx] = coalesce(link, escape_html(decode_utf8(columns[idx]))).alias(
        title_column, metadata={_MARKUP_METADATA_KEY: True}
    )
    return positional_df.select(columns)


def add_link_column(rows: DataFrame, link_base: str) -> DataFrame:
    """Append a ``URL`` column linking to each row's saved query, or null where ``query_id`` is null."""
    positional_df, columns = _with_positional_names(rows)
    link = anchor(
        saved_query_url(columns[rows.columns.index("query_id")], link_base),
        lit("Click here"),
    )
    return positional_df.select(
        *columns, link.alias("URL", metadata={_MARKUP_METADATA_KEY: True})
    )


def hide_columns(rows: DataFrame, hidden: str | Iterable[str]) -> DataFrame:
    """Drop one or more columns, logging a warning for any that do not exist."""
    names = [hidden] if isinstance(hidden, str) else list(hidden)
    if missing := [name for name in names if name not in rows.columns]:
        logger.warning(
            "cannot hide columns that the result does not have: %s", ", ".join(missing)
        )
    return rows.drop(*(name for name in names if name not in missing))


def header(column: str) -> str:
    """Return the display header for a column name."""
    label = column.replace("_", " ").title()
    for substring, replacement in HEADER_REPLACEMENTS.items():
        label = label.replace(substring, replacement)
    return label


def relabel_headers(rows: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Rename every column, except those in ``keep``, to its display header."""
    return rows.toDF(*(name if name in keep else header(name) for name in rows.columns))


def format_times(rows: DataFrame) -> DataFrame:
    """Print the time columns of a relabelled result like ``05 Sep 2024 15:04:05``.

    Only dates, times and texts that spell one are printed so. Any other value under such a header stays as it is.
    """
    positional_df, columns = _with_positional_names(rows)
    for idx, (field, value) in enumerate(zip(rows.schema, columns)):
        if field.name in TIME_HEADERS and isinstance(
            field.dataType, DateType | TimestampNTZType | TimestampType
        ):
            columns[idx] = display_time(value).alias(field.name)
        elif field.name in TIME_HEADERS and isinstance(field.dataType, StringType):
            formatted = when(
                value.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}"), display_time(value)
            )
            columns[idx] = coalesce(formatted, value).alias(field.name)
    return positional_df.select(columns)


def format_for_display(
    rows: DataFrame,
    link_base: str,
    hidden: str | Iterable[str] = (),
    keep: Collection[str] = (),
) -> DataFrame:
    """Add links, hide columns, relabel headers and format times. Columns in ``keep`` pass through unchanged.

    A result with ``query_id`` has its ``title`` linked, or gets a link column if it has no ``title``.
    """
    if "query_id" in rows.columns:
        rows = (link_titles if "title" in rows.columns else add_link_column)(
            rows, link_base
        )
    return format_times(relabel_headers(hide_columns(rows, hidden), keep))


def render_html_rows(rows: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Return the columns in ``keep`` plus ``html``, a table row with one cell per remaining column."""
    positional_df, columns = _with_positional_names(rows)
    passthrough_columns = (
        value for field, value in zip(rows.schema, columns) if field.name in keep
    )
    cells = (
        _render_cell(value, field)
        for field, value in zip(rows.schema, columns)
        if field.name not in keep
    )
    return positional_df.select(
        *passthrough_columns, wrap_in_tag("tr", *cells).alias("html")
    )


def render_table_header(headers: Iterable[str]) -> str:
    """Render the opening tags and header row of an HTML table."""
    cells = "".join(f"<th>{escape_label(label)}</th>" for label in headers)
    return f"<table><thead><tr>{cells}</tr></thead><tbody>"


def render_grouped_tables(rows: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Render one ``html`` table per group of a top-k result, ordered by ``rank``, which is not displayed."""
    keep = [*group_columns, "rank"]
    header_html = render_table_header(name for name in rows.columns if name not in keep)
    body = concat_in_order(col("rank"), col("html"))
    table = concat(lit(header_html), body, lit(TABLE_END))
    return render_html_rows(rows, keep).groupBy(*group_columns).agg(table.alias("html"))


def _with_positional_names(rows: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Return the DataFrame with positional column names, and expressions that restore the original names.

    This allows referencing columns whose original names are duplicated or contain dots.
    """
    aliases = [f"_{idx}" for idx in range(len(rows.columns))]
    return rows.toDF(*aliases), [
        col(alias).alias(name) for alias, name in zip(aliases, rows.columns)
    ]


def _render_cell(value: Column, field: StructField) -> Column:
    return wrap_in_tag(
        "td",
        (
            value
            if field.metadata.get(_MARKUP_METADATA_KEY)
            else escape_html(decode_utf8(value))
        ),
    )
