"""Read and write indexed web archives (WARC).

The index stores each record's ``file``, ``offset``, ``length``, ``url``, ``payload_digest``, ``page_id``,
``record_type`` and ``refers_to``. Callers filter it with regular DataFrame operations. The selected byte
ranges are then sorted, and nearby ranges are coalesced into a few large reads.

Executors access archives through PyArrow filesystems: a shared mount, HDFS, S3 or GCS. Each task attempt
writes its own files and only files in the committed index are read, so retries after executor loss are safe.
"""

import gzip
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    octet_length,
    sha1,
    sha2,
    unhex,
    when,
)

from tiffin.llm.scratch import Scratch, store
from tiffin.llm.tasks import SHARD_BYTES, Columns, map_batches, shuffle_partitions
from tiffin.llm.warc_format import (
    RESPONSE,
    REVISIT,
    Record,
    decode_record,
    encode_record,
    scan_members,
)
from tiffin.operators.joins import lookup_join
from tiffin.operators.merge import first_per_key
from tiffin.storage.folder import StorageFolder

_RECORD_METADATA_SCHEMA = "page_id long, url string, record_type string, payload_digest string, refers_to long"
_INDEX_SCHEMA = f"{_RECORD_METADATA_SCHEMA}, file string, offset long, length long"

_ROWS_PER_BATCH = 4096


def write_archives(
    pages: DataFrame,
    location: str,
    revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    date: datetime | None = None,
) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) to WARC files in a new folder and return the stored index.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the highest id becomes
    the response record and the rest become revisit records. Files roll over once they reach ``file_bytes``.
    ``date`` is the capture time.

    Null html is written as an empty payload, and the index preserves URLs as given, including nulls.
    Duplicate rows each get a record, rows with a null ``page_id`` are dropped, and other columns are ignored.
    """
    folder = StorageFolder(pages.sparkSession, location)
    payload = coalesce(col("html").cast("binary"), lit(b""))
    valid_pages = pages.filter(col("page_id").isNotNull()).select(
        col("page_id").cast("long"), col("url").cast("string"), payload.alias("payload")
    )
    # WARC payload digests use SHA-1, which is not collision-resistant, so deduplicate on SHA-256.
    valid_pages = valid_pages.withColumn("identity", unhex(sha2("payload", 256)))
    duplicate_groups = (
        valid_pages.filter(octet_length("payload") >= revisit_bytes)
        .groupBy("identity")
        .agg(F.max("page_id").alias("response_id"), F.min("page_id").alias("first_id"))
        .filter("first_id < response_id")
    )
    capture_time = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_files,
        folder.path("archives"),
        uuid.uuid4().hex,
        capture_time,
        file_bytes,
    )
    with Scratch(pages.sparkSession) as scratch:
        is_revisit = col("page_id") < col("response_id")
        records = lookup_join(
            valid_pages, scratch.store(duplicate_groups), ["identity"], "left"
        ).select(
            "page_id",
            "url",
            when(is_revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
            sha1("payload").alias("payload_digest"),
            when(is_revisit, col("response_id")).alias("refers_to"),
            when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
        )
        folder.create("archives")
        return store(
            map_batches(
                records,
                lambda batches: _batch_rows(write_partition(batches)),
                _INDEX_SCHEMA,
            ),
            folder.path("index"),
        )


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """Read the index from a folder written by `write_archives`."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(
        StorageFolder(spark, location).path("index")
    )


def index_archives(files: DataFrame) -> DataFrame:
    """Index the existing archives listed in the ``file`` column. Each record must be its own gzip member."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in _iter_rows(batches):
            fs, path = _resolve_filesystem(row["file"])
            with fs.open_input_stream(path, compression=None) as archive:
                for offset, length, data in scan_members(archive):
                    yield _index_entry(decode_record(data), row["file"], offset, length)

    file_paths = (
        files.select("file")
        .distinct()
        .repartition(shuffle_partitions(files.sparkSession), "file")
    )
    return map_batches(
        file_paths, lambda batches: _batch_rows(scan_partition(batches)), _INDEX_SCHEMA
    )


def read_records(
    selected: DataFrame, max_gap: int = 64 << 10, max_read: int = 8 << 20
) -> DataFrame:
    """Fetch and parse the records for the ``selected`` index rows. Revisits have an empty ``payload``.

    Records at most ``max_gap`` bytes apart are coalesced into reads of up to ``max_read`` bytes; a larger
    record is read on its own. All columns except ``file`` and ``offset`` are parsed from the archives.
    A corrupt record fails the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for file, entries in groupby(_iter_rows(batches), itemgetter("file")):
            fs, path = _resolve_filesystem(file)
            with fs.open_input_file(path) as archive:
                for ranges in coalesce_ranges(
                    map(itemgetter("offset", "length"), entries), max_gap, max_read
                ):
                    start = ranges[0][0]
                    data = archive.read_at(sum(ranges[-1]) - start, start)
                    for offset, length in ranges:
                        record = decode_record(
                            gzip.decompress(
                                data[offset - start : offset - start + length]
                            )
                        )
                        yield {**record._asdict(), "file": file, "offset": offset}

    # Index rows are much smaller than their records, so AQE must not coalesce these partitions by size.
    offset_bucket = floor(col("offset") / max_read)
    ranges = selected.select("file", "offset", "length")
    ranges = ranges.repartition(
        shuffle_partitions(selected.sparkSession), "file", offset_bucket
    )
    schema = f"{_RECORD_METADATA_SCHEMA}, payload binary, file string, offset long"
    return map_batches(
        ranges.sortWithinPartitions("file", "offset"),
        lambda batches: _batch_rows(read_partition(batches)),
        schema,
    )


def read_pages(index: DataFrame, selected: DataFrame | None = None) -> DataFrame:
    """Read the ``page_id``, ``url`` and full ``payload`` for the ``selected`` index rows (default: all).

    Revisits resolve to the payload of their response, which is fetched once and need not be selected. The
    payload is null if the response is missing from the index. Records without page ids, such as those from
    other tools, are matched on digest only. Record types other than response and revisit are skipped.
    """
    selected = index if selected is None else selected
    is_response = col("record_type") == RESPONSE
    join_keys = ["holder", "payload_digest"]
    range_cols = ["file", "offset", "length"]

    def response_key(id_column: str) -> Column:
        return coalesce(col(id_column).cast("string"), lit("")).alias("holder")

    responses = index.filter(is_response).select(
        response_key("page_id"), "payload_digest", *range_cols
    )
    revisits = selected.filter(col("record_type") == REVISIT).select(
        "page_id", "url", response_key("refers_to"), "payload_digest"
    )
    resolved = lookup_join(
        revisits, first_per_key(responses, join_keys, range_cols), join_keys, "left"
    ).drop(*join_keys)
    page_ranges = resolved.unionByName(
        selected.filter(is_response).select("page_id", "url", *range_cols)
    )
    payloads = read_records(page_ranges.select(*range_cols).dropna().distinct())
    pages = lookup_join(
        page_ranges,
        payloads.select("file", "offset", "payload"),
        ["file", "offset"],
        "left",
    )
    return pages.select("page_id", "url", "payload")


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int, max_read: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(offset, length)`` ranges so that each group can be fetched in a single read."""
    group: list[tuple[int, int]] = []
    for offset, length in ranges:
        if group and (
            offset - sum(group[-1]) > max_gap
            or offset + length - group[0][0] > max_read
        ):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def _write_files(
    folder: str,
    crawl: str,
    date: str,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    records = (Record(**row) for row in _iter_rows(batches))
    for first_record in records:
        file = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        offset = 0
        fs, path = _resolve_filesystem(file)
        with fs.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        ) as archive:
            for record in chain([first_record], records):
                length = archive.write(encode_record(record, crawl, date))
                yield _index_entry(record, file, offset, length)
                offset += length
                if offset >= file_bytes:
                    break


def _index_entry(record: Record, file: str, offset: int, length: int) -> dict:
    return {
        **record._asdict(),
        "payload": b"",
        "file": file,
        "offset": offset,
        "length": length,
    }


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style location, which is not percent-encoded, to a PyArrow filesystem and path."""
    if location.startswith("file:"):
        return FileSystem.from_uri("/" + location.removeprefix("file:").lstrip("/"))
    return FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batch_rows(rows: Iterable[dict]) -> Iterator[Columns]:
    """Group rows into columnar batches bounded by row count and total payload size."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row["payload"])
        if batch_bytes >= SHARD_BYTES or len(batch) >= _ROWS_PER_BATCH:
            yield _rows_to_columns(batch)
            batch, batch_bytes = [], 0
    if batch:
        yield _rows_to_columns(batch)


def _rows_to_columns(rows: list[dict]) -> Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}
