"""Test WARC parsing and revisit resolution. All records are synthetic."""

import gzip
import random

import pytest
from pyspark.sql.functions import col, lit

from lagledger.llm.warc import canonical_url, parse_records, read_warc, resolve_revisits
from tests.support import session_settings

NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def record(
    record_id, url, second, status, *headers, body=b"", fields=(), line_end="\r\n"
) -> bytes:
    block = (
        line_end.join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode() + body
    )
    type_fields = (
        ["WARC-Type: revisit", NOT_MODIFIED]
        if status == 304
        else ["warc-type: response"]
    )
    warc_header = [
        "WARC/1.1",
        *fields,
        *type_fields,
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Target-URI: {url}",
    ]
    warc_header += [
        f"WARC-Date: 2024-01-01T00:00:{second:02}Z",
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(warc_header).encode() + block + b"\r\n\r\n"


def resolve(spark, records) -> dict:
    df = spark.createDataFrame(
        [(raw_record, "extra") for raw_record in records], "record binary, url string"
    )
    rows = resolve_revisits(
        parse_records(df).withColumns({"outcome": lit(1), "original": lit(1)})
    ).collect()
    assert len({row.record_id for row in rows}) == len(rows)
    return {row.record_id: row for row in rows}


def test_canonicalizes_urls(spark):
    cases = {
        "HTTP://me@Example.COM:80?b=2&utm_source=x&a=1#top": "http://example.com/?a=1&b=2",
        "https://example.com:443/A/?": "https://example.com/A/",
        "https://example.com:80/@a?utm_id=1": "https://example.com:80/@a",
        "http://a/%7Ex/%41%2fb%?%61=%3d%zz": "http://a/~x/A%2Fb%?a=%3D%zz",
        "http://a/caf%c3%a9 é": "http://a/caf%C3%A9%20%C3%A9",
        "http://a/p/../q/./r//../%2E%2e": "http://a/q/",
        "http://a/../../b/.../c.": "http://a/b/.../c.",
        "/no/scheme": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", canonical_url(col("url"))).collect()) == cases


def test_revisit_inherits_payload_and_merges_only_allowed_headers(spark):
    body = b"\xff\xfe not text \r\n\r\n" * 50_000
    original_headers = [
        'ETag: "1"',
        "Content-Length: 9",
        "Set-Cookie: old",
        "Server: one",
        " two",
        "Connection: close",
    ]
    revisit_headers = [
        'etag: "1"',
        "Content-Length: 0",
        "set-cookie: a",
        "set-cookie: b",
        "Connection: X-Hop",
        "X-Hop: 1",
    ]
    records = [
        record("full", "http://a/", 1, 200, *original_headers, body=body),
        record("again", "HTTP://A#x", 2, 304, *revisit_headers),
    ]
    revisit = resolve(spark, records * 2)["again"]
    assert (revisit.outcome, revisit.original_id, revisit.payload == body) == (
        "resolved",
        "full",
        True,
    )
    assert [": ".join(header) for header in revisit.headers] == [
        "Content-Length: 9",
        "Server: one two",
        'etag: "1"',
        "set-cookie: a",
        "set-cookie: b",
    ]


def test_revisit_outcomes_for_validators_and_edge_case_records(spark):
    cases = [
        (
            ['ETag: "1"', "Last-Modified: x"],
            ['ETag: "1"', "Last-Modified: y"],
            "resolved",
        ),
        (
            ['ETag: "1"', "Last-Modified: x"],
            ['ETag: "2"', "Last-Modified: x"],
            "validator_mismatch",
        ),
        (['ETag: "1"'], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], ['ETag: "1"'], "validator_mismatch"),
        (["Last-Modified: x"], ["Last-Modified: x"], "resolved"),
        (["Last-Modified: x"], ["Last-Modified: y"], "validator_mismatch"),
        (["Last-Modified: x"], ['ETag: "1"'], "no_common_validator"),
        ([], [], "resolved"),
    ]
    records = [None, b"", b"\xff\r\n\r\nnot a record"]
    for index, (original_headers, revisit_headers, _) in enumerate(cases):
        url = f"http://a/{index}"
        records += [
            record(f"full{index}", url, 1, 200, *original_headers),
            record(index, url, 2, 304, *revisit_headers),
        ]
    records += [
        record("a", "http://b/", 1, 200, fields=["WARC-Payload-Digest: sha1:A"]),
        record(
            "other digest", "http://b/", 2, 304, fields=["WARC-Payload-Digest: sha1:B"]
        ),
        record("b", "http://c/", 1, 404),
        record("c", "http://c/", 2, 200, fields=["WARC-Truncated: length"]),
        record("d", "http://c/", 3, 200, body=b"this is cut off")[:-10],
        record("e", "http://c/", 4, 200),
        record("f", "http://c/", 99, 200),
        record("same instant", "http://c/", 4, 304),
        record("bad date", "http://c/", 99, 304),
        record("g", "nowhere", 1, 200),
        record("bad url", "nowhere", 2, 304),
    ]
    revisits = resolve(spark, records)
    assert {record_id: row.outcome for record_id, row in revisits.items()} == {
        **{str(index): outcome for index, (*_, outcome) in enumerate(cases)},
        "other digest": "validator_mismatch",
        "same instant": "no_original",
        "bad date": "malformed",
        "bad url": "malformed",
    }
    assert all(
        (row.payload is None) == (row.headers is None) == (row.outcome != "resolved")
        for row in revisits.values()
    )


def test_parses_headers_with_lf_line_endings(spark):
    body = b"\r\nfirst\r\n\r\nsecond\n\nthird"
    records = [
        record(
            "bare",
            "http://a/",
            1,
            200,
            'ETag: "1"',
            "Server: one",
            " two",
            body=body,
            line_end="\n",
        ),
        record("again", "http://a/", 2, 304, 'ETag: "1"', line_end="\n").replace(
            b"\r\n", b"\n"
        ),
        record("usual", "http://b/", 1, 200, body=b"\n\n" + body),
        record("once more", "http://b/", 2, 304),
    ]
    revisits = resolve(spark, records)
    assert (revisits["again"].payload, revisits["once more"].payload) == (
        body,
        b"\n\n" + body,
    )
    assert dict(revisits["again"].headers) == {"Server": "one two", "ETag": '"1"'}


def test_digests_are_compared_only_when_algorithm_and_encoding_match(spark):
    cases = {
        "SHA-1:abcd==": ([], "resolved"),
        "sha1:DCBA": (['ETag: "1"'], "validator_mismatch"),
        "sha256:DC": (['ETag: "1"'], "resolved"),
        "sha1:0123456789": (['ETag: "1"'], "resolved"),
        "sha256:ABCD": ([], "no_common_validator"),
    }
    records = [
        record(
            "full",
            "http://a/",
            1,
            200,
            'ETag: "1"',
            fields=["WARC-Payload-Digest: sha1:ABCD"],
        )
    ]
    for digest, (headers, _) in cases.items():
        records.append(
            record(
                digest,
                "http://a/",
                2,
                304,
                *headers,
                fields=[f"WARC-Payload-Digest: {digest}"],
            )
        )
    outcomes = {
        record_id: row.outcome for record_id, row in resolve(spark, records).items()
    }
    assert outcomes == {digest: outcome for digest, (_, outcome) in cases.items()}


def test_skewed_urls_match_brute_force(spark, spread_out):
    rng, records, captures = random.Random(1), [], []
    for record_id in map("{:03}".format, range(500)):
        page, second, status = (
            max(0, rng.randint(-20, 20)),
            rng.randrange(60),
            rng.choice([200, 304, 304]),
        )
        fields = rng.sample(
            ["ETag", "Last-Modified", "Expires", "Content-Type", "Upgrade"],
            rng.randrange(6),
        )
        headers = {field: rng.choice("aab") for field in fields}
        url = rng.choice(["http://a/~{}", "HTTP://A:80/x/../%7e{}#y"]).format(page)
        lines = map(": ".join, headers.items())
        line_end = rng.choice(["\n", "\r\n"])
        records.append(
            record(
                record_id,
                url,
                second,
                status,
                *lines,
                body=record_id.encode(),
                line_end=line_end,
            )
        )
        captures.append((page, status, second, record_id, headers))

    def brute_force(page: int, second: int, revisit_headers: dict) -> tuple:
        if not (
            candidates := [
                capture[2:]
                for capture in captures
                if capture[:2] == (page, 200) and capture[2] < second
            ]
        ):
            return "no_original", None, None
        _, original_id, original_headers = max(candidates)
        validators = [
            field for field in ("ETag", "Last-Modified") if field in revisit_headers
        ]
        common = [field for field in validators if field in original_headers]
        if validators and not (
            common and revisit_headers[common[0]] == original_headers[common[0]]
        ):
            return "validator_mismatch" if common else "no_common_validator", None, None
        merged = original_headers | {
            field: value
            for field, value in revisit_headers.items()
            if field != "Content-Type"
        }
        return (
            "resolved",
            original_id.encode(),
            sorted(header for header in merged.items() if header[0] != "Upgrade"),
        )

    revisits = resolve(spark, records)
    assert {
        record_id: (row.outcome, row.payload, row.headers and sorted(row.headers))
        for record_id, row in revisits.items()
    } == {
        record_id: brute_force(page, second, headers)
        for page, status, second, record_id, headers in captures
        if status == 304
    }


@pytest.mark.parametrize("name", ["cut.warc.gz", "cut"])
def test_truncated_file_returns_records_before_truncation(spark, tmp_path, name):
    records = [
        record(n, "http://a/", n, 200, body=random.Random(n).randbytes(300_000))
        for n in range(4)
    ]
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(records[0]))
    (tmp_path / name).write_bytes(b"".join(map(gzip.compress, records[1:]))[:-100_000])
    parsed = parse_records(read_warc(spark, str(tmp_path))).collect()
    assert sorted(row.record_id for row in parsed if not row.truncated) == [
        "0",
        "1",
        "2",
    ]
    with pytest.raises(Exception, match="EOF"):
        read_warc(spark, str(tmp_path), strict=True).collect()


def test_files_are_split_into_records_by_content_length(spark, tmp_path):
    records = [
        record(n, "http://a/", n, 200, body=b"\r\n\r\nWARC/1.1\r\n" * n)
        for n in range(4)
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(records[:2]))
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, records[2:])))
    assert (
        sorted(
            row.record + b"\r\n\r\n"
            for row in read_warc(spark, str(tmp_path)).collect()
        )
        == records
    )


def test_empty_input_returns_no_rows(spark):
    assert resolve(spark, []) == {}


def test_streaming_files_across_batches_preserves_bytes(spark, spread_out, tmp_path):
    rng = random.Random(3)
    fragments = [b"\r\n", b"\r", b"\n", b"\xff\x00", b"\x1f\x8b", b"WARC/1.1", b"text"]
    bodies = [
        rng.randbytes(3_000_000),
        *(b"".join(rng.choices(fragments, k=n % 40)) for n in range(201)),
    ]
    records = [
        record(n, "http://a/", 0, 200, body=body) for n, body in enumerate(bodies)
    ]
    (tmp_path / "one.warc.gz").write_bytes(b"".join(map(gzip.compress, records[:100])))
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(b"".join(records[110:])))
    (tmp_path / "unnamed").write_bytes(gzip.compress(b"".join(records[100:110])))
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    size_limits = dict.fromkeys(
        ["spark.sql.sources.binaryFile.maxLength", "spark.sql.files.maxPartitionBytes"],
        "100000",
    )
    with session_settings(spark, size_limits):
        records_df = read_warc(spark, str(tmp_path))
        assert sorted(
            row.record + b"\r\n\r\n" for row in records_df.collect()
        ) == sorted(records * 2)
    assert records_df.sparkSession is spark
