"""Read and parse WARC records, and resolve "not modified" revisits to their original content.

On an HTTP 304, a crawler stores a revisit record with headers but no payload. The payload comes from the latest
earlier full response for the same URL, provided that the validators match (RFC 9111, 4.3.4). That response's
headers are updated with the revisit's headers (RFC 9111, 3.2).
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    unhex,
    upper,
    when,
)

from lagledger.llm.batches import CHUNK_BYTES, Batches, map_batches
from lagledger.llm.words import as_list
from lagledger.operators.lookups import lookup
from lagledger.operators.ordered import OrderedRows, running_max
from lagledger.operators.sieve import Sieve
from lagledger.sinks.scratch import materialize
from lagledger.sinks.tables import no_rows

# Connection-specific header fields, which are never stored.
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "upgrade",
)
# Header fields that describe the stored payload. A revisit must not overwrite them.
PAYLOAD_HEADERS = (
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "transfer-encoding",
)
# Query parameters that track the traffic source and do not identify the resource.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid)(=|$)"

_BLANK_LINE = "\r\n\r\n"
_MAX_FILE_BYTES = 1 << 40
_UNRESERVED_ESCAPE_PATTERN = "(?i)^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"
_URL_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"


def read_warc(spark: SparkSession, path: str, *, strict: bool = False) -> DataFrame:
    """Read plain or gzipped WARC files into a binary ``record`` column, skipping any bytes between records.

    Each file is streamed by its own task, so it can be any size. A truncated or corrupt file yields the records before
    the point of corruption, and possibly one partial record. Spark cannot distinguish corrupt gzip from a failed read;
    with ``strict``, both fail the job. Files without records produce no rows.
    """
    ignored_errors = () if strict else (EOFError, gzip.BadGzipFile, zlib.error)

    def split_records(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in zip(*map(as_list, batch.columns)))
        buffer, buffered_bytes = [], 0
        for _, file_rows in groupby(rows, itemgetter(0)):
            with suppress(*ignored_errors):
                for record in _iter_records(
                    io.BufferedReader(_ChunkReader(chunk for _, chunk in file_rows))
                ):
                    buffer.append(record)
                    if (buffered_bytes := buffered_bytes + len(record)) >= CHUNK_BYTES:
                        yield pa.record_batch({"record": buffer})
                        buffer, buffered_bytes = [], 0
        yield pa.record_batch({"record": pa.array(buffer, pa.binary())})

    reader = _clone_session_without_file_splits(spark).read.option(
        "ignoreCorruptFiles", not strict
    )
    chunks = reader.text(path, lineSep=_BLANK_LINE).select(
        "_metadata.file_path", col("value").cast("binary")
    )
    # The union rebinds the scan to the caller's session.
    return map_batches(
        no_rows(spark, chunks.schema).union(chunks), split_records, "record binary"
    )


def _clone_session_without_file_splits(spark: SparkSession) -> SparkSession:
    """Clone the session so that each file is read by one task. Otherwise Spark would split files mid-record."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for setting in ("maxPartitionBytes", "openCostInBytes"):
        session.conf.set(f"spark.sql.files.{setting}", _MAX_FILE_BYTES)
    return session


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the binary ``record`` column; other columns are ignored.

    Returns ``record_id``, ``type``, ``url``, ``date``, ``profile``, ``truncated`` and ``payload_digest`` from the WARC
    header, and the HTTP ``status``, ``headers`` (``name`` and ``value``, in order) and ``payload``. Missing or
    malformed fields are null, and a record shorter than its declared length is flagged as ``truncated``. Both CRLF and
    LF line endings are accepted. Produces one row per input record, so empty input produces no rows.
    """
    record, block = col("record"), col("block")

    def extract_header_text(message: Column, size_col: str) -> Column:
        return make_valid_utf8(substring(message, 1, col(size_col)).cast("string"))

    def get_warc_field(name: str) -> Column:
        value = regexp_extract(
            "warc_head", rf"(?i)\n{name}:[ \t]*<?([^\r\n]*?)>?[ \t]*([\r\n]|\z)", 1
        )
        return nullif(value, lit(""))

    sections = (
        records.select(record, _header_size(record).alias("warc_size"))
        .withColumn("warc_head", extract_header_text(record, "warc_size"))
        .withColumn("block_size", get_warc_field("Content-Length").try_cast("int"))
        .withColumn(
            "block",
            substring(
                record, col("warc_size") + 1, least("block_size", length(record))
            ),
        )
        .withColumn("http_size", _header_size(block))
        .withColumn("http_head", extract_header_text(block, "http_size"))
    )
    # The generator blocks predicate pushdown, so downstream filters do not cause each record to be parsed repeatedly.
    sections = sections.select(
        inline(
            array(struct("warc_head", "block_size", "block", "http_size", "http_head"))
        )
    )
    status = regexp_extract("http_head", r"^HTTP/[0-9.]+ ([0-9]{3})\b", 1).try_cast(
        "int"
    )
    is_complete = (length(block) == col("block_size")).eqNullSafe(True)
    return sections.select(
        get_warc_field("WARC-Record-ID").alias("record_id"),
        lower(get_warc_field("WARC-Type")).alias("type"),
        get_warc_field("WARC-Target-URI").alias("url"),
        get_warc_field("WARC-Date").try_cast("timestamp").alias("date"),
        get_warc_field("WARC-Profile").alias("profile"),
        (get_warc_field("WARC-Truncated").isNotNull() | ~is_complete).alias(
            "truncated"
        ),
        get_warc_field("WARC-Payload-Digest").alias("payload_digest"),
        status.alias("status"),
        when(status.isNotNull(), _parse_header_fields(col("http_head"))).alias(
            "headers"
        ),
        when(
            status.isNotNull(), substring(block, col("http_size") + 1, length(block))
        ).alias("payload"),
    )


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form (RFC 3986, 6.2), or return null if it has no scheme.

    Lowercases the scheme and host and replaces an empty path with ``/``. Percent-encodes only the characters that
    require it, using uppercase hex. Removes dot segments, userinfo, the default port, the fragment and tracking
    parameters, and sorts the remaining query parameters.
    """
    scheme, host, path, query = (
        regexp_extract(trim(url), _URL_PATTERN, group) for group in range(1, 5)
    )
    origin = regexp_replace(
        lower(concat(scheme, host)), r"^(?:(http:.*):80|(https:.*):443)$", "$1$2"
    )
    resource = concat(
        nullif(origin, lit("")), _remove_dot_segments(_normalize_percent_encoding(path))
    )
    parameters = split(_normalize_percent_encoding(query), "&")
    parameters = F.filter(
        parameters,
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    return regexp_replace(
        concat(resource, lit("?"), array_join(sort_array(parameters), "&")), r"\?$", ""
    )


def _normalize_percent_encoding(component: Column) -> Column:
    """Decode percent-encoded unreserved characters, and percent-encode everything outside printable ASCII."""

    def normalize(token: Column) -> Column:
        return (
            when(
                token.rlike(_UNRESERVED_ESCAPE_PATTERN),
                unhex(F.right(token, lit(2))).cast("string"),
            )
            .when(token.startswith("%"), upper(token))
            .when(token.rlike("^[!-~]"), token)
            .otherwise(regexp_replace(F.hex(token), "..", "%$0"))
        )

    tokens = regexp_extract_all(
        component, lit(r"%\p{XDigit}{2}|%|[^!-~]+|[!-$&-~]+"), 0
    )
    return when(
        component.rlike("%|[^!-~]"), array_join(transform(tokens, normalize), "")
    ).otherwise(component)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(stack: Column, segment: Column) -> Column:
        parent = F.slice(stack, 1, greatest(F.size(stack) - 1, lit(0)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", stack)
            .otherwise(array_append(stack, segment))
        )

    # A path that ends in a dot segment refers to a directory, so add a trailing slash.
    segments = split(regexp_replace(substr(path, lit(2)), r"(^|/)\.\.?$", "$0/"), "/")
    return concat(
        lit("/"),
        array_join(
            aggregate(segments, array().cast("array<string>"), apply_segment), "/"
        ),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve each ``server-not-modified`` revisit among parsed records; columns beyond those are ignored.

    Its original is the latest strictly earlier response with status 200, not truncated, for the same canonical URL.
    Of several at the same instant it is the one with the largest ``record_id``. Returns a row per revisit:
    ``record_id``, ``url``, ``canonical_url``, ``date``, ``outcome``, ``original_id`` and ``original_date``. If the
    outcome is ``resolved``, ``headers`` holds the merged headers and ``payload`` the original's. Otherwise both are
    null, and the outcome says why:

    - ``malformed``: the revisit has no usable URL or date.
    - ``no_original``: there is no earlier full response.
    - ``validator_mismatch``: payload digests or entity tags differ, or, without tags on both, the modification dates.
      Digests are compared only if they are of one algorithm and encoding.
    - ``no_common_validator``: the revisit has validators, and the original has none of those.

    A revisit without any validator is resolved, since a server need not repeat them. Records that share an id are
    taken to be copies and count once, and records without an id are passed over. An empty table gives no rows. No URL
    is given to a single task.
    """
    records_with_id = records.filter(col("record_id").isNotNull())
    is_full = (
        (col("type") == "response")
        & (col("status") == 200)
        & ~coalesce("truncated", lit(False))
    )
    is_revisit = (col("type") == "revisit") & col("profile").endswith(
        "/server-not-modified"
    )
    columns = (
        "record_id",
        "type",
        "url",
        "date",
        "profile",
        "status",
        "truncated",
        "payload_digest",
        "headers",
    )
    metadata = materialize(records_with_id.select(*columns))

    validators = [
        _get_header(col("headers"), name).alias(name)
        for name in ("etag", "last-modified")
    ]
    captures = metadata.filter(is_full | is_revisit).select(
        canonical_url(col("url")).alias("canonical_url"),
        "date",
        (col("type") == "response").alias("is_full"),
        "record_id",
        struct("date", "record_id", "payload_digest", *validators).alias("own"),
        when(is_revisit, struct("url", "headers")).alias("revisit"),
    )
    # Revisits sort first on timestamp ties, so they match only strictly earlier responses.
    ordered = OrderedRows.of(
        captures, ["canonical_url"], ["date", "is_full", "record_id"]
    )
    revisits = ordered.before(
        original=running_max(when(col("is_full") & col("date").isNotNull(), col("own")))
    )
    revisits = revisits.rows.filter(~col("is_full")).dropDuplicates(["record_id"])
    revisits = revisits.withColumn(
        "original", when(col("canonical_url").isNotNull(), col("original"))
    )
    classified = materialize(
        revisits.select(
            "record_id",
            "revisit.url",
            "canonical_url",
            "date",
            _classify_revisit(col("own"), col("original")).alias("outcome"),
            col("original.record_id").alias("original_id"),
            col("original.date").alias("original_date"),
            "revisit.headers",
        )
    )

    resolved = classified.filter(col("outcome") == "resolved")
    originals = (
        Sieve(resolved, "original_id")
        .passing(records_with_id, "record_id")
        .filter(is_full)
    )
    originals = originals.select(
        col("record_id").alias("original_id"), col("headers").alias("stored"), "payload"
    )
    enriched = lookup(resolved, originals, ["original_id"], has_copies=True)
    enriched = enriched.withColumn(
        "headers", merge_headers(col("stored"), col("headers"))
    )
    unresolved = classified.filter(col("outcome") != "resolved").drop("headers")
    return enriched.select(*classified.columns, "payload").unionByName(
        unresolved, allowMissingColumns=True
    )


def merge_headers(stored: Column, incoming: Column) -> Column:
    """Merge a 304's headers into the stored ones, replacing each updatable field with all of its incoming lines."""

    def exclude(headers: Column, names: Column) -> Column:
        return F.filter(
            headers, lambda header: ~array_contains(names, lower(header["name"]))
        )

    def drop_hop_by_hop(headers: Column) -> Column:
        options = array_join(
            F.filter(headers, lambda header: lower(header["name"]) == "connection")[
                "value"
            ],
            ",",
        )
        names = concat(lit(list(HOP_BY_HOP_HEADERS)), split(lower(options), r"\s*,\s*"))
        return coalesce(
            exclude(headers, array_except(names, lit(list(PAYLOAD_HEADERS)))), array()
        )

    def upsert(existing: Column, updates: Column) -> Column:
        return concat(
            exclude(existing, transform(updates["name"], lambda name: lower(name))),
            updates,
        )

    # Aggregating over one element binds both arrays to lambda variables, so neither is recomputed per header.
    return aggregate(
        array(exclude(drop_hop_by_hop(incoming), lit(list(PAYLOAD_HEADERS)))),
        drop_hop_by_hop(stored),
        upsert,
    )


def _classify_revisit(revisit: Column, original: Column) -> Column:
    # A strong ETag matches only the identical strong ETag. A weak one also matches the strong ETag with the same value.
    etags_match = (revisit["etag"] == original["etag"]) | (
        revisit["etag"] == concat(lit("W/"), original["etag"])
    )
    headers_match = coalesce(
        etags_match, revisit["last-modified"] == original["last-modified"]
    )
    validators_match = least(
        headers_match,
        _digests_match(revisit["payload_digest"], original["payload_digest"]),
    )
    has_validator = coalesce(
        revisit["etag"], revisit["last-modified"], revisit["payload_digest"]
    ).isNotNull()
    return (
        when(col("canonical_url").isNull() | revisit["date"].isNull(), "malformed")
        .when(original.isNull(), "no_original")
        .when(~validators_match, "validator_mismatch")
        .when(validators_match.isNull() & has_validator, "no_common_validator")
        .otherwise("resolved")
    )


def _digests_match(left: Column, right: Column) -> Column:
    """Compare two digests. Return null unless they have the same algorithm and length (and therefore encoding)."""
    left, right = (
        regexp_replace(lower(digest), "-(?=[^:]*:)|=+$", "") for digest in (left, right)
    )
    same_algorithm = substring_index(left, ":", 1) == substring_index(right, ":", 1)
    return when(same_algorithm & (length(left) == length(right)), left == right)


def _header_size(message: Column) -> Column:
    """Return the byte count through the first blank line, or more than the message length if there is none."""
    # The cast preserves the raw bytes, and substring_index searches them byte by byte.
    raw = message.cast("string")
    before_crlf_blank = substring_index(raw, "\n\r\n", 1)
    before_lf_blank = substring_index(concat(before_crlf_blank, lit("\n")), "\n\n", 1)
    return least(octet_length(before_crlf_blank) + 3, octet_length(before_lf_blank) + 2)


def _get_header(headers: Column, name: str) -> Column:
    return get(F.filter(headers, lambda header: lower(header["name"]) == name), 0)[
        "value"
    ]


def _parse_header_fields(header_text: Column) -> Column:
    """Parse the header fields after the start line, unfolding continuation lines that begin with whitespace."""
    unfolded = regexp_replace(header_text, r"\r?\n[ \t]+", " ")
    field_pattern = lit(r"\n([^:\r\n]+):[ \t]*([^\r\n]*[^\r\n \t]|)")
    names, values = (
        regexp_extract_all(unfolded, field_pattern, group) for group in (1, 2)
    )
    return arrays_zip(names, values).cast("array<struct<name: string, value: string>>")


class _ChunkReader(io.RawIOBase):
    """Byte stream that reassembles a file from chunks that were split on blank lines."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = chunks
        self._current = io.BytesIO(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            not (size := self._current.readinto(buffer))
            and (chunk := next(self._pieces, None)) is not None
        ):
            self._current = io.BytesIO(_BLANK_LINE.encode() + chunk)
        return size


def _iter_records(reader: io.BufferedReader) -> Iterator[bytes]:
    stream = gzip.open(reader) if reader.peek().startswith(b"\x1f\x8b") else reader
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            header = line
            while line.strip():
                header += (line := stream.readline())
            length_match = re.search(
                rb"(?i)\nContent-Length:[ \t]*([0-9]{1,10})", header
            )
            yield header + stream.read(int(length_match[1]) if length_match else 0)
