"""Tests for WARC archives and the capture index. All pages are synthetic."""

import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from nthwise.llm.capture_index import lookup_captures, url_key, write_index
from nthwise.llm.warc import read_pages, read_records, write_archive
from tests.helpers import assert_rows, column, table

PAGES_SCHEMA = "page_id bigint, url string, html string, digest string, offset string"
LONG, SHORT = "é" * 50, "é" * 49 + "x"
ADVERSARIAL_HTML = (
    "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00😀" * 9 + "\r\n\r\n"
)


def make_pages(spark, rows):
    return table(
        spark, PAGES_SCHEMA, [(*row, "clash", "clash") for row in rows]
    ).repartition(3)


def test_records_round_trip_with_revisits(spark, tmp_path, any_scale):
    rows = [
        (5, "http://b.example/", LONG, 2),
        (2, "http://a.example/", LONG, None),
        (None, "http://c.example/", LONG, 2),
        (7, None, LONG, 2),
        (7, None, LONG, 2),
        (3, "http://a.example/", SHORT, None),
        (4, "http://a.example/#top", SHORT, None),
        (8, "http://d.example/" + "x" * 2000, None, None),
        (9, None, "", None),
        (10, "http://e.example/", ADVERSARIAL_HTML, None),
        (11, "http://f.example/", "long " * 2_000_000, None),
    ]
    pages_df = make_pages(spark, [row[:3] for row in rows])
    archive_dir = str(tmp_path / "an archive")
    write_archive(pages_df, archive_dir)
    expected = []
    for page_id, url, html, original_id in rows:
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        expected.append(
            (
                page_id,
                url,
                record_type,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                original_id,
            )
        )
    assert_rows(
        read_records(pages_df, archive_dir).drop("payload", "refers_to_url"), expected
    )
    assert_rows(
        read_pages(pages_df, archive_dir),
        [(page_id, url, html or "") for page_id, url, html, _ in rows],
    )
    lookup_df = table(
        spark, "url string", [("HTTPS://www.B.example",), ("http://unknown.example/",)]
    )
    assert_rows(read_pages(lookup_df, archive_dir), [(5, "http://b.example/", LONG)])


def test_writes_standard_warc_and_prevents_url_header_injection(spark, tmp_path):
    pages_df = make_pages(
        spark,
        [
            (1, "http://a.example/é\r\nWARC-Type: forged", ADVERSARIAL_HTML),
            (2, "http://b.example/", ADVERSARIAL_HTML),
        ],
    )
    write_archive(
        pages_df.coalesce(1),
        str(tmp_path / "archive"),
        captured_at=datetime(2025, 1, 6, tzinfo=UTC),
    )
    (file,) = (tmp_path / "archive" / "warc").iterdir()
    remaining = gzip.decompress(file.read_bytes())
    records = {}
    while remaining:
        header, remaining = remaining.split(b"\r\n\r\n", 1)
        version, *lines = header.decode("ascii").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        assert version == "WARC/1.1" and remaining[size : size + 4] == b"\r\n\r\n"
        records[fields["WARC-Type"]], remaining = (
            fields | {"block": remaining[:size]},
            remaining[size + 4 :],
        )
    assert (
        records["response"]["block"].split(b"\r\n\r\n", 1)[1]
        == ADVERSARIAL_HTML.encode()
    )
    assert records["revisit"]["WARC-Refers-To"] == records["response"]["WARC-Record-ID"]
    assert records["revisit"]["WARC-Date"] == "2025-01-06T00:00:00Z"


def test_ignores_files_from_failed_attempts_and_rejects_overwrite(spark, tmp_path):
    pages_df = make_pages(spark, [(1, "http://a.example/", LONG)])
    archive_dir = tmp_path / "archive"
    write_archive(pages_df, str(archive_dir))
    for file in list(archive_dir.rglob("*.gz")):
        file.with_name(f"lost-{file.name}").write_bytes(file.read_bytes()[:-3])
    assert_rows(
        read_pages(pages_df, str(archive_dir)), [(1, "http://a.example/", LONG)]
    )
    with pytest.raises(FileExistsError):
        write_archive(pages_df, str(archive_dir))


def test_url_key_reverses_host(spark):
    expected = {
        "http://www.Example.org:80/a?b#c": "org,example)/a?b",
        "https://me@m.example.org:8080": "org,example,m:8080)/",
        "example.org?q=a b": "org,example)/?q=a%20b",
        None: ")/",
    }
    assert (
        dict(
            column(spark, expected, "string").select("v", url_key(F.col("v"))).collect()
        )
        == expected
    )


def test_lookup_matches_full_scan_across_blocks_and_pages(spark, tmp_path, any_scale):
    urls = [f"http://h{i % 17}.example/{'😀' * (i % 2)}￮{i}" for i in range(400)]
    captures = [
        (url, "file", offset, 1)
        for offset, url in enumerate([*urls, *["http://h5.example/hot"] * 200])
    ]
    captures_df = table(
        spark, "url string, file string, offset bigint, length bigint", captures
    )
    write_index(captures_df, tmp_path.as_uri(), block_lines=7, page_lines=3)
    lookup_urls = {
        *urls[::3],
        "http://h5.example/hot",
        "http://a/",
        "http://h5.example/hos",
        "http://zz/",
    }
    result_df = lookup_captures(
        table(spark, "url string", [(url,) for url in lookup_urls] * 2),
        tmp_path.as_uri(),
    )
    assert_rows(
        result_df.select("offset"),
        [(offset,) for url, _, offset, _ in captures if url in lookup_urls],
    )


def test_lookup_reads_only_required_blocks(spark, tmp_path):
    captures_df = spark.range(100, 200).selectExpr(
        "'a/' || id AS url", "'f' AS file", "id AS offset", "id AS length"
    )
    write_index(captures_df, tmp_path.as_uri(), block_lines=5)
    first_file = min((tmp_path / "blocks").iterdir())
    # Corrupt the first block so the lookup fails if it reads it.
    first_file.write_bytes(bytes(20) + first_file.read_bytes()[20:])
    assert_rows(
        lookup_captures(
            table(spark, "url string", [("a/150",)]), tmp_path.as_uri()
        ).select("offset"),
        [(150,)],
    )


def test_handles_empty_input(spark, tmp_path):
    write_archive(make_pages(spark, []), str(tmp_path / "archive"))
    assert (
        read_pages(
            table(spark, "url string", [("http://a.example/",)]),
            str(tmp_path / "archive"),
        ).collect()
        == []
    )
