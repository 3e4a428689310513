"""Intermediate tables materialised on shared storage so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tiffin.session import configure, new_workspace

# Makes Spark delete shuffle files as soon as a write finishes instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Tasks buffer an entire row group when reading or writing, and Spark cannot spill that memory.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 16 << 20}

# Spark decodes row groups in batches of thousands of rows, regardless of row size.
_ONE_ROW_PER_GROUP_OPTIONS = {
    "parquet.block.row.count.limit": 1,
    "parquet.enable.dictionary": False,
}

# Maps (session, config key) to (number of active writes, original config value).
_active_writes: dict[tuple[SparkSession, str], tuple[int, str]] = {}
_active_writes_lock = Lock()


def store(
    rows: DataFrame, location: str | None = None, *, large_rows: bool = False
) -> DataFrame:
    """Materialise ``rows`` as a new Parquet table, on shared storage by default, and read it back.

    Set ``large_rows`` for megabyte-sized rows, so that tasks write and read one row at a time.
    """
    spark = configure(rows.sparkSession)
    location = location or new_workspace(spark)
    write_options = (
        _ONE_ROW_PER_GROUP_OPTIONS if large_rows else _SMALL_ROW_GROUP_OPTIONS
    )
    with write_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.options(**write_options).parquet(location, compression="zstd")
    return spark.read.schema(rows.schema).parquet(location)


class Scratch:
    """Temporary directory for an operator's intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_workspace(spark)
        self._tables = 0

    def new_location(self) -> str:
        """Return an unused path in the scratch directory."""
        self._tables += 1
        return f"{self._folder}/{self._tables}"

    def store(self, rows: DataFrame, *, large_rows: bool = False) -> DataFrame:
        """Like `store`, but the table is deleted with the scratch directory."""
        return store(rows, self.new_location(), large_rows=large_rows)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(path, True)


@contextmanager
def write_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config, and restore it when the last concurrent write that uses it finishes."""
    with _active_writes_lock:
        ref_count, original_value = _active_writes.get((spark, name)) or (
            0,
            spark.conf.get(name),
        )
        _active_writes[spark, name] = ref_count + 1, original_value
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _active_writes_lock:
            ref_count, original_value = _active_writes.pop((spark, name))
            if ref_count > 1:
                _active_writes[spark, name] = ref_count - 1, original_value
            else:
                spark.conf.set(name, original_value)
