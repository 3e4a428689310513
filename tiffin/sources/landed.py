"""Readers for raw text files landed by polls, discovered recursively under a source directory.

``fetched_at`` is parsed from a directory name such as ``fetched_at=20240210T010000``, with optional
fractional seconds. It falls back to the file's modification time in UTC. Filtering on it prunes whole files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    explode,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    to_timestamp_ntz,
    trim,
    when,
)

from tiffin.session import configure

POLL_TIME_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]"


def read_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read one row per non-blank line, with columns ``doc`` and ``fetched_at``."""
    lines = configure(spark).read.text(source_dir, recursiveFileLookup=True)
    return lines.select(col("value").alias("doc"), _fetched_at()).filter(
        trim("doc") != ""
    )


def read_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read one row per file, with columns ``file``, ``text`` and ``fetched_at``.

    Spark returns no rows for zero-byte files, so they are added from its input file listing.
    """
    contents = configure(spark).read.text(
        source_dir, wholetext=True, recursiveFileLookup=True
    )
    file_path = _normalise_path(col("_metadata.file_path")).alias("file")
    all_files = spark.range(1).select(
        explode(split(lit("\n".join(contents.inputFiles())), "\n")).alias("path")
    )
    non_empty_files = spark.read.load(
        source_dir, "binaryFile", recursiveFileLookup=True
    ).select(file_path)
    empty_files = (
        all_files.filter("path <> ''")
        .select(_normalise_path(col("path")).alias("file"))
        .subtract(non_empty_files)
    )
    return contents.select(file_path, col("value").alias("text"), _fetched_at()).union(
        empty_files.select("file", lit(""), _parse_poll_time(col("file")))
    )


def _fetched_at() -> Column:
    modified_at = convert_timezone(
        None, lit("UTC"), col("_metadata.file_modification_time")
    )
    return coalesce(_parse_poll_time(col("_metadata.file_path")), modified_at).alias(
        "fetched_at"
    )


def _parse_poll_time(path: Column) -> Column:
    timestamp_str = regexp_extract(
        path, r"/fetched_at=([0-9]{8}T[0-9]{6}(?:\.[0-9]{1,6})?)/", 1
    )
    return to_timestamp_ntz(
        when(timestamp_str != "", timestamp_str), lit(POLL_TIME_FORMAT)
    )


def _normalise_path(path: Column) -> Column:
    return regexp_replace(path, "^([a-z0-9]+):///", "$1:/")
