"""URL construction and normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    substring_index,
    when,
)

from lagledger.functions.text import ascii_lower

UNKNOWN_SERVER = "Unknown Server URL"

# Captures scheme, authority and path, based on RFC 3986 appendix B. Spark's parse_url rejects many logged URLs.
_URL_PARTS = r"(?s)^(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*).*"
_PATH_WITHOUT_SERVER = r"^(?:[A-Za-z]+://[^/?#;]*)?([^?#;]*)"
_NUMERIC_SEGMENT = r"(?=[0-9])(?<![^/])[0-9]++(?![^/])"


def saved_query_url(query_id: Column, link_base: str) -> Column:
    """Build the URL of a saved query's page, using ``link_base`` verbatim. Returns null if the id is missing."""
    numeric_id = query_id.cast("string").try_cast("decimal(19, 0)")
    return concat(lit(f"{link_base}/addedit?queryId="), numeric_id.cast("string"))


def normalize_url(url: Column) -> Column:
    """Normalize a URL to ``scheme://authority/path``, stripping the last segment's parameters and one trailing slash.

    Returns :data:`UNKNOWN_SERVER` if the authority has an unmatched bracket.
    """
    # Run the regex only once. "?" and "#" are safe delimiters because no capture group can contain them.
    parts = regexp_replace(url, _URL_PARTS, "$1?$2#$3")
    scheme, path = substring_index(parts, "?", 1), substring_index(parts, "#", -1)
    authority = substring_index(substring_index(parts, "#", 1), "?", -1)
    normalized_url = concat(
        ascii_lower(scheme),
        lit("://"),
        authority,
        regexp_replace(path, r";[^/]*+\z", ""),
    )
    is_malformed = authority.contains("[") != authority.contains("]")
    return when(is_malformed, UNKNOWN_SERVER).otherwise(
        regexp_replace(normalized_url, r"/\z", "")
    )


def extract_url_path(url: Column) -> Column:
    """Extract a URL's path, dropping the server, parameters, query string, fragment and trailing slashes."""
    return rtrim(regexp_extract(url, _PATH_WITHOUT_SERVER, 1), lit("/"))


def api_route(url: Column) -> Column:
    """Convert a URL to a route template by replacing each numeric path segment with ``{id}``."""
    return regexp_replace(extract_url_path(url), _NUMERIC_SEGMENT, "{id}")
