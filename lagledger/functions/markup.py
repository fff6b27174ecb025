"""Helpers for building HTML fragments."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    concat,
    concat_ws,
    lit,
    replace,
    sort_array,
    struct,
)

# HTML special characters and their entities. The ampersand must come first to avoid double escaping.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}


def escape_html(text: Column) -> Column:
    """Escape text for use in element content or a double-quoted attribute. Nulls are preserved."""
    for character, entity in HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def escape_label(label: str) -> str:
    """Escape a Python string, such as a heading, in the same way as :func:`escape_html`."""
    return label.translate(str.maketrans(HTML_ENTITIES))


def wrap_in_tag(tag: str, *content: Column) -> Column:
    """Wrap markup in an HTML element. Null content is skipped."""
    return concat_ws("", lit(f"<{tag}>"), *content, lit(f"</{tag}>"))


def anchor(url: Column, label: Column) -> Column:
    """Build a link that opens in a new tab, escaping the URL and label. Returns null if the URL is null."""
    link_text = coalesce(escape_html(label), lit(""))
    return concat(
        lit('<a href="'),
        escape_html(url),
        lit('" target="_blank">'),
        link_text,
        lit("</a>"),
    )


def concat_in_order(position: Column, markup: Column) -> Column:
    """Concatenate a group's fragments in ``position`` order. Use only for bounded groups, such as a top ten."""
    fragments = sort_array(
        collect_list(struct(position.alias("position"), markup.alias("markup")))
    )
    return array_join(fragments["markup"], "")
