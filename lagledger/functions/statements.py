"""Classification and normalization of logged SQL statements."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from lagledger.functions.text import ascii_lower, decode_utf8

# The clause that the query UI uses to fetch the first page of a result.
FIRST_PAGE_CLAUSE = "limit 0, 101"
# The hint that backup tools add to their queries. This is a LIKE pattern, so an underscore matches any character.
BACKUP_PATTERN = "%SQL_NO_CACHE%"

# Matches a table name after its keyword. The leading lookahead is only an optimization to fail fast at most positions.
_TABLE_NAME_PATTERN = (
    r"(?=[fjiu])(?<!\w)(?:from|join|into|update)(?=\s+(?:\w+\.)?(\w+))"
)
# Matches a table name and the next word, which is the alias if the table has one.
_TABLE_ALIAS_PATTERN = (
    r"(?<!\w)(?:from|join|update) (?=(?:\w+\.)?(\w+)(?: (?:as )?(\w+))?)"
)
# These match the optionally qualified column that starts a predicate, and the qualified right side of an equi-join.
_CONDITION_PATTERN = r"(?<!\w)(?:where|on|and|or)[ (]+(?:([a-z_]\w*)\.)?([a-z_]\w*+) ?"
_EQUI_JOIN_PATTERN = r"= ?([a-z_]\w*)\.([a-z_]\w*)"
# Predicates that can use an index, as (predicate type, pattern, capture group of the column qualifier).
_INDEXABLE_PREDICATES = (
    (
        "equality",
        _CONDITION_PATTERN + rf"(?:(?!{_EQUI_JOIN_PATTERN})=|<=>|in\b|is null\b)",
        1,
    ),
    ("range", _CONDITION_PATTERN + r"(?:<(?!=?>)|>|between\b|like\b)", 1),
    ("join", _CONDITION_PATTERN + _EQUI_JOIN_PATTERN, 1),
    ("join", _CONDITION_PATTERN + _EQUI_JOIN_PATTERN, 3),
)


def is_paged(query_sql: Column, clause: str = FIRST_PAGE_CLAUSE) -> Column:
    """Return whether a statement contains the first-page clause (case-insensitive), or null for null input."""
    # Prefilter with a substring search on the longest non-letter part, so that most rows skip the regex.
    prefilter_text = max(re.split("[A-Za-z]+", clause), key=len).strip()
    return query_sql.contains(prefilter_text) & query_sql.rlike(
        f"(?i){re.escape(clause)}"
    )


def is_backup(sql_text: Column) -> Column:
    """Return whether a statement's bytes contain the backup hint, or null for null input."""
    # Prefilter with a substring search, so that nearly all rows skip decoding and pattern matching.
    return sql_text.cast("string").contains("CACHE") & decode_utf8(sql_text).like(
        BACKUP_PATTERN
    )


def statement_shape(sql_text: Column) -> Column:
    """Reduce a statement to a template by normalizing case and whitespace and masking literals and value lists."""
    template = regexp_replace(
        ascii_lower(decode_utf8(sql_text)), r"'[^']*'|[0-9]+", "?"
    )
    template = regexp_replace(template, r"\s+", " ")
    return trim(regexp_replace(template, r"[?][?, ]*[?]", "?"))


def mask_string_literals(sql_text: Column) -> Column:
    """Lowercase a statement, replace string literals with ``?`` and strip backticks. Identifiers keep their digits."""
    text = regexp_replace(ascii_lower(decode_utf8(sql_text)), r"'[^']*'", "?")
    return replace(text, lit("`"))


def extract_table_names(masked_sql: Column) -> Column:
    """Extract the distinct, unqualified names of the tables a statement reads or writes, in order of appearance."""
    return array_distinct(regexp_extract_all(masked_sql, lit(_TABLE_NAME_PATTERN), 1))


def normalize_statement(sql_text: Column) -> Column:
    """Normalize a statement like :func:`statement_shape`, but preserve identifiers and strip backticks and comments."""
    text = regexp_replace(mask_string_literals(sql_text), r"(?s)/\*.*?(?:\*/|\z)", " ")
    text = regexp_replace(regexp_replace(text, r"\b[0-9]+\b", "?"), r"\s+", " ")
    return trim(regexp_replace(text, r"[?][?, ]*[?]", "?"))


def extract_predicate_columns(normalized_sql: Column) -> Column:
    """Extract the distinct ``(table_name, column_name, use)`` of a normalized statement's indexable predicates.

    This uses regexes rather than a SQL parser. Qualifiers are resolved against table names and aliases, and
    unqualified columns are resolved only in single-table statements. Anything else is omitted.
    """

    def extract_all(pattern: str, group: int) -> Column:
        return regexp_extract_all(normalized_sql, lit(pattern), group)

    def extract_predicates(use: str, pattern: str, group: int) -> Column:
        return zip_with(
            extract_all(pattern, group),
            extract_all(pattern, group + 1),
            lambda qualifier, name: struct(
                qualifier.alias("qualifier"), name.alias("name"), lit(use).alias("use")
            ),
        )

    statement = struct(
        extract_all(_TABLE_ALIAS_PATTERN, 1).alias("tables"),
        extract_all(_TABLE_ALIAS_PATTERN, 2).alias("aliases"),
        array_distinct(
            concat(*(extract_predicates(*spec) for spec in _INDEXABLE_PREDICATES))
        ).alias("conditions"),
    )
    # Passing the struct as a lambda argument evaluates the regexes once per statement instead of once per predicate.
    return transform(array(statement), _resolve_qualifiers)[0]


def _resolve_qualifiers(statement: Column) -> Column:
    tables = statement["tables"]
    single_table = when(size(array_distinct(tables)) == 1, tables[0])

    def resolve(predicate: Column) -> Column:
        qualifier = predicate["qualifier"]
        by_alias = get(
            tables, array_position(statement["aliases"], qualifier).cast("int") - 1
        )
        by_name = when(array_contains(tables, qualifier), qualifier)
        table = when(qualifier == "", single_table).otherwise(
            coalesce(by_alias, by_name)
        )
        name, use = predicate["name"], predicate["use"]
        return struct(
            table.alias("table_name"), name.alias("column_name"), use.alias("use")
        )

    predicates = transform(statement["conditions"], resolve)
    return array_distinct(
        F.filter(predicates, lambda predicate: predicate["table_name"].isNotNull())
    )
