"""Test WARC parsing and revisit resolution. All archives and pages are synthetic."""

import gzip
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from ledgermart.llm.revisits import resolve_revisits
from ledgermart.llm.urls import canonical_url
from ledgermart.llm.warc import parse_records, read_records
from tests.llm.corpus import collect_by_id, with_conflicting_columns
from tests.support import frame, sorted_rows

PAGE_URL = "http://example.com/"


def record(name, kind, minute, block: bytes, url=PAGE_URL, extra="") -> bytes:
    date = (
        "never"
        if minute is None
        else f"{datetime(2024, 1, 1) + timedelta(minutes=minute):%Y-%m-%dT%H:%M:%SZ}"
    )
    fields = f"WARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\nwarc-target-uri: {url}\r\nWARC-Date: {date}\r\n{extra}"
    return (
        f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def http(status: int, headers, body: bytes = b"") -> bytes:
    return (
        "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode("latin-1")
        + body
    )


def response(name, minute, *headers, status=200, body=b"page", **options) -> bytes:
    return record(name, "response", minute, http(status, headers, body), **options)


def revisit(name, minute, *headers, **options) -> bytes:
    return record(name, "revisit", minute, http(304, headers), **options)


def parse_archive(spark, records):
    return parse_records(
        frame(spark, "record BINARY", [(raw_record,) for raw_record in records])
    )


def test_canonicalizes_urls(spark):
    cases = {
        "HTTP://Example.COM:80": "http://example.com/",
        "<https://example.com.:443/a/./b/../C#top>": "https://example.com/a/C",
        "https://example.com:80/../a/b/..": "https://example.com:80/a/",
        "http://Me@example.com/%7euser/%2f%zz%c3%a9": "http://Me@example.com/~user/%2F%zz%C3%A9",
        "http://example.com/a//b/?z=1&utm_source=x&a=2&&a=1": "http://example.com/a//b/?a=2&a=1&z=1",
        "http://example.com?gclid=1": "http://example.com/",
        "not a url": None,
        "": None,
        None: None,
    }
    urls = frame(spark, "url STRING", [(url,) for url in cases])
    assert dict(urls.select("url", canonical_url(col("url"))).collect()) == cases


@pytest.mark.parametrize(
    "name, pack", [("a.warc", bytes), ("a.warc.gz", gzip.compress)]
)
def test_files_are_read_byte_for_byte(spark, tmp_path, name, pack):
    body = bytes(range(256)) * 8_000 + b"\r\n\r\n\r\n"
    records = [
        record("0", "warcinfo", 0, b"software: none\r\n"),
        response(
            "1",
            1,
            "Server: caf\xe9",
            "X-Folded: a\r\n\tb",
            body=body,
            url=f"{PAGE_URL}é",
        ),
        revisit("2", 2),
    ]
    (tmp_path / name).write_bytes(b"".join(map(pack, records)))
    rows = collect_by_id(read_records(spark, str(tmp_path)), "record_id")
    assert [
        (row.status, row.payload, row.truncated) for _, row in sorted(rows.items())
    ] == [
        (None, b"software: none\r\n", False),
        (200, body, False),
        (304, b"", False),
    ]
    assert (rows["1"].target_uri, dict(rows["1"].headers)) == (
        f"{PAGE_URL}é",
        {"Server": "café", "X-Folded": "a b"},
    )


@pytest.mark.parametrize("slice_seconds", [60, 3600])
def test_as_of_join_matches_brute_force(shuffling_spark, slice_seconds):
    rng = random.Random(0)
    captures = [
        (f"{n:03}", rng.choice("aaabcd"), rng.randrange(500), rng.random() < 0.2)
        for n in range(400)
    ]
    records = [
        (
            response(record_id, minute, url=PAGE_URL + page)
            if is_full
            else revisit(record_id, minute, url=f"HTTP://EXAMPLE.com/{page}#")
        )
        for record_id, page, minute, is_full in captures
    ]
    expected = [
        (
            record_id,
            max(
                (
                    (m, n)
                    for n, p, m, full in captures
                    if full and p == page and m < minute
                ),
                default=(0, None),
            )[1],
        )
        for record_id, page, minute, is_full in captures
        if not is_full
    ]
    resolved = resolve_revisits(parse_archive(shuffling_spark, records), slice_seconds)
    assert sorted_rows(resolved.select("revisit_id", "response_id")) == expected


def test_cache_validators_determine_outcome(spark):
    original_last_modified = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"
    newer_last_modified = "Last-Modified: Tue, 02 Jan 2024 00:00:00 GMT"
    profile = (
        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified\r\n"
    )
    cases = {
        "validated": [
            revisit(0, 5, 'etag: W/"v1"', newer_last_modified),
            revisit(1, 5, original_last_modified),
        ],
        "unvalidated": [
            revisit(2, 5, extra="WARC-Payload-Digest: md5:B\r\n"),
            record(3, "revisit", 5, b"", PAGE_URL, profile),
        ],
        "etag_mismatch": [revisit(4, 5, 'ETag: "v2"', original_last_modified)],
        "last_modified_mismatch": [revisit(5, 5, newer_last_modified)],
        "digest_mismatch": [
            revisit(
                6, 5, original_last_modified, extra="WARC-Payload-Digest: sha1:B\r\n"
            )
        ],
        "no_earlier_response": [revisit(7, 1, original_last_modified)],
        "unplaceable": [revisit(8, None), revisit(9, 5, url="")],
    }
    other_records = [
        response(
            "full",
            1,
            'ETag: "v1"',
            original_last_modified,
            extra="WARC-Payload-Digest: sha1:A\r\n",
        ),
        response("error", 2, status=500),
        response("cut", 3, extra="WARC-Truncated: length\r\n"),
        response("short", 4, body=b"a longer page")[:-9],
        record("other profile", "revisit", 5, http(200, [])),
    ]
    resolved = resolve_revisits(
        parse_archive(
            spark,
            [
                *other_records,
                *(raw_record for group in cases.values() for raw_record in group),
            ],
        )
    )
    assert [
        row[1:]
        for row in sorted_rows(resolved.select("revisit_id", "outcome", "payload"))
    ] == [
        (outcome, b"page" if outcome.endswith("validated") else None)
        for outcome, group in cases.items()
        for _ in group
    ]


def test_only_permitted_headers_are_merged(spark):
    stored_headers = [
        "Content-Length: 4",
        "Content-Type: text/html",
        "Vary: A",
        "Vary: B",
        "Server: old",
    ]
    revisit_headers = [
        "vary: C",
        "Content-Length: 0",
        "Content-Type: x/y",
        "Connection: close, X-Hop",
        "X-Hop: 1",
        "Age: 7",
    ]
    (row,) = resolve_revisits(
        parse_archive(
            spark, [response(0, 0, *stored_headers), revisit(1, 1, *revisit_headers)]
        )
    ).collect()
    assert [": ".join(header) for header in row.headers] == [
        *stored_headers[:2],
        "Server: old",
        "vary: C",
        "Age: 7",
    ]


def test_handles_nulls_ties_duplicates_and_extra_columns(spark):
    # The first three records are intentionally corrupted.
    invalid_records = [
        None,
        b"",
        b"\xff\xfe: \r\nContent-Length: -3\r\n\r\n\x00",
        response("undated", None),
    ]
    records = parse_archive(
        spark,
        [*invalid_records, response("a", 0), *[response("b", 0), revisit("r", 1)] * 2],
    )
    resolved = resolve_revisits(
        with_conflicting_columns(records, "url", "row", "outcome")
    )
    assert sorted_rows(resolved.select("revisit_id", "response_id")) == [("r", "b")] * 2


def test_empty_table(spark):
    assert resolve_revisits(parse_archive(spark, [])).isEmpty()
