"""Tests that WARC archives round-trip exactly and that their index matches a scan of the files."""

import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from tests.llm.support import collect_by_id, add_conflicting_columns_and_null_ids
from tests.support import make_df, values
from tiffin.llm.warc import (
    coalesce_ranges,
    index_archives,
    read_index,
    read_pages,
    read_records,
    write_archives,
)

PAGES = "page_id long, url string, html string"

# Synthetic pages. One payload mimics a WARC record header, and one URL attempts header injection.
ROWS = [
    (-1, "https://example.org/a?b=c", "é" * 500),
    (2, None, "é" * 500),
    (3, "https://example.org/ü\r\nWARC-Type: revisit", "é" * 500),
    (4, "", "x" * 999),
    (5, "https://example.org/5", "x" * 999),
    (6, "https://example.org/6", None),
    (7, "https://example.org/7", ""),
    (8, "https://example.org/8", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"),
    (9, "https://example.org/9", "".join(map(str, range(300_000)))),
]
PAYLOADS = {page_id: (html or "").encode() for page_id, _, html in ROWS}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    crawl_dir = tmp_path_factory.mktemp("warc") / "first crawl"
    write_archives(
        add_conflicting_columns_and_null_ids(
            make_df(spark, PAGES, ROWS).coalesce(2), "page_id"
        ),
        str(crawl_dir),
        file_bytes=900,
    )
    return crawl_dir


def test_only_large_duplicate_payloads_become_revisit_records(spark, folder):
    records = collect_by_id(read_records(read_index(spark, str(folder)), max_read=700))
    assert records.keys() == PAYLOADS.keys()
    for page_id, record in records.items():
        expected = (
            ("revisit", 3, b"")
            if page_id < 3
            else ("response", None, PAYLOADS[page_id])
        )
        assert (record.record_type, record.refers_to, record.payload) == expected
        assert record.payload_digest == hashlib.sha1(PAYLOADS[page_id]).hexdigest()


def test_pages_round_trip_even_when_referenced_response_is_not_selected(spark, folder):
    index = read_index(spark, str(folder))
    assert sorted(map(tuple, read_pages(index).collect())) == [
        (page_id, url, PAYLOADS[page_id]) for page_id, url, _ in ROWS
    ]
    selected_df = read_pages(index, index.filter("page_id IN (2, 8)"))
    assert values(selected_df, "page_id", "payload") == [
        (2, PAYLOADS[2]),
        (8, PAYLOADS[8]),
    ]


def test_rebuilt_index_matches_stored_index(spark, folder):
    files = list(folder.glob("archives/*.warc.gz"))
    assert len(files) > 2 and all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )
    index = read_index(spark, str(folder))
    assert collect_by_id(index_archives(index).drop("url")) == collect_by_id(
        index.drop("url")
    )


def test_truncated_byte_range_raises(spark, folder):
    index = read_index(spark, str(folder))
    with pytest.raises(PythonException):
        read_records(index.withColumn("length", index.length - 9)).collect()


def test_coalesces_nearby_ranges_up_to_max_read():
    ranges = [(0, 10), (0, 10), (12, 8), (40, 10), (50, 25), (75, 500), (575, 1)]
    assert list(coalesce_ranges(ranges, max_gap=5, max_read=35)) == [
        ranges[:3],
        ranges[3:5],
        [ranges[5]],
        [ranges[6]],
    ]


def test_writes_record_for_each_duplicate_row(spark, tmp_path):
    index = write_archives(make_df(spark, PAGES, ROWS[:2] * 2), str(tmp_path / "crawl"))
    assert (
        values(index, "page_id", "record_type")
        == [(-1, "revisit")] * 2 + [(2, "response")] * 2
    )
    assert read_pages(index).count() == 4


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert read_pages(
        write_archives(make_df(spark, PAGES, []), str(tmp_path / "crawl"))
    ).isEmpty()


def test_reads_pages_from_third_party_archive(spark, tmp_path):
    def make_gzip_member(
        record_type: str, url: str, digest: str | None, body: str
    ) -> bytes:
        block = f"HTTP/1.1 200 OK\r\n\r\n{body}"
        headers = [
            f"WARC-Type: {record_type}",
            f"WARC-Target-URI: {url}",
            "Content-Type: application/http",
        ]
        headers += [f"WARC-Payload-Digest: sha1:{digest}"] if digest else []
        lines = [
            "WARC/1.0",
            *headers,
            f"Content-Length: {len(block)}",
            "",
            block,
            "",
            "",
        ]
        return gzip.compress("\r\n".join(lines).encode())

    # Synthetic records with placeholder digests.
    records = [
        ("request", "a", None, ""),
        ("response", "a", "FIRST", "one"),
        ("response", "b", None, "two"),
        ("revisit", "c", "FIRST", ""),
        ("revisit", "d", "ELSEWHERE", ""),
    ]
    archive = tmp_path / "crawl.warc.gz"
    archive.write_bytes(b"".join(make_gzip_member(*record) for record in records))
    pages = read_pages(
        index_archives(spark.createDataFrame([(str(archive),)], "file string"))
    )
    actual = sorted((row.url, row.payload) for row in pages.collect())
    assert actual == [("a", b"one"), ("b", b"two"), ("c", b"one"), ("d", None)]
