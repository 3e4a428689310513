"""Helpers for running vectorised functions in Spark tasks on size-bounded Arrow batches.

Each function returns a mapping of column names to arrays, which these helpers convert to the output
schema.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiffin.llm.arrays import lengths_to_offsets

Columns = Mapping[str, Any]

# Bytes of text a task processes at a time. Memory usage is roughly 40x this size.
SHARD_BYTES = 4 << 20

# Partition limit, unless spark.sql.shuffle.partitions is higher. Above it, tasks process multiple groups.
_MANY_PARTITIONS = 1 << 14


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def split_text_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into shards with about ``shard_bytes`` of ``text`` each."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        starts = np.unique(byte_offsets // shard_bytes, return_index=True)[1]
        for start, length in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, length)


def map_text_shards(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Apply ``func`` to each text shard of ``df`` without a shuffle."""
    return map_batches(
        df, lambda batches: map(func, split_text_shards(batches, shard_bytes)), schema
    )


def text_predicate(predicate: Callable[[pa.Array], np.ndarray]) -> Column:
    """Evaluate ``predicate`` on ``text`` as an Arrow UDF. Filtering on it keeps other columns in the JVM."""

    def evaluate(texts: pa.Array) -> pa.Array:
        shards = split_text_shards([pa.record_batch({"text": texts})], SHARD_BYTES)
        return pa.array(
            np.concatenate(
                [np.zeros(0, bool), *[predicate(shard["text"]) for shard in shards]]
            )
        )

    return arrow_udf(evaluate, "boolean")(col("text").cast("string"))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of record batches."""
    to_table = _make_table_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from to_table(columns).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must bound the group size."""
    to_table = _make_table_builder(schema)
    return groups.applyInArrow(lambda group: to_table(func(group)), schema)


def map_numbered_groups(
    df: DataFrame,
    group_col: str,
    num_groups: int,
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Run `map_groups` on group ids from 0 to ``num_groups``, assigned round-robin to balance partitions."""
    num_partitions = min(
        num_groups, max(shuffle_partitions(df.sparkSession), _MANY_PARTITIONS)
    )
    return map_groups(
        df.repartitionById(num_partitions, group_col).groupBy(group_col), func, schema
    )


def map_cogroups(
    left: GroupedData,
    right: GroupedData,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup both sides by key and apply ``func`` to each pair. The caller must bound the group size."""
    to_table = _make_table_builder(schema)
    return left.cogroup(right).applyInArrow(
        lambda lhs, rhs: to_table(func(lhs, rhs)), schema
    )


def _make_table_builder(schema: str) -> Callable[[Columns], pa.Table]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.table(columns, schema=arrow_schema)
