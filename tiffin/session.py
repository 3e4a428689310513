"""Spark session configuration, shared scratch space and concurrent job execution."""

import os
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Settings that can only be applied at session startup. None of them affects query results.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark clean up unreferenced checkpoints so that they do not accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A full run generates several hundred classes, and builds thousands of column expressions.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SETTINGS = {
    # Keep the last value for duplicate keys in a JSON object. By default Spark rejects such input.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions across tasks even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Write loaded, rejected and pending rows concurrently. By default Spark sorts each batch by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


def start_session() -> SparkSession:
    """Get or create a configured session. The master and all resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName("tiffin").config(map=STARTUP_SETTINGS)
    return configure(SparkSession.getActiveSession() or builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings that the library relies on. Called automatically when opening feeds or a layer."""
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out. It then gets the folder that the environment
    variable ``TIFFIN_SCRATCH_DIR`` names, or else one inside its SQL warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    default_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    sc.setCheckpointDir(os.environ.get("TIFFIN_SCRATCH_DIR") or default_dir)
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, for jobs that are not given a location."""
    return f"{shared_folder(spark).rstrip('/')}/tiffin-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def columnar_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but use Parquet for column pruning on wide rows. The copy is deleted on exit."""
    spark = rows.sparkSession
    temp_dir = new_workspace(spark)
    try:
        rows.write.parquet(temp_dir, compression="zstd")
        yield spark.read.schema(rows.schema).parquet(temp_dir)
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(hadoop_path, True)


def repartition_small_scan(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a scan across all cores before expensive parsing, unless it has enough partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, unique_column)


def with_shuffle_partitions(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Return a new session with the same config but its own shuffle partition count, isolating other jobs."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session


def run_concurrently(
    spark: SparkSession,
    jobs: Mapping[str, Callable[[], T]],
    needs: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, T]:
    """Run jobs concurrently and return their results by name.

    Each job waits for its dependencies in ``needs``, which must appear earlier in ``jobs``. A failure stops
    only downstream jobs, and all failures are raised at the end as one ``ExceptionGroup``.
    """

    def run_job(job: Callable[[], T], dependencies: Sequence[Future]) -> T:
        for future in dependencies:
            future.result()
        return job()

    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        for name, job in jobs.items():
            dependencies = [
                futures[upstream] for upstream in (needs or {}).get(name, ())
            ]
            futures[name] = pool.submit(
                inheritable_thread_target(spark)(run_job), job, dependencies
            )
    failures = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if failures:
        raise ExceptionGroup(
            f"Failed: {', '.join(failures)}", list(dict.fromkeys(failures.values()))
        )
    return {name: future.result() for name, future in futures.items()}
