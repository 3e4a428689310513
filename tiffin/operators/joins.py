"""Many-to-one lookup joins."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

# Maximum number of keys to broadcast, each as an 8-byte hash.
SMALL_BATCH = 2_000_000


def lookup_join(
    df: DataFrame,
    parents: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup table with few rows per key.

    Spark broadcasts ``parents`` only if it is within the broadcast threshold. Otherwise adaptive execution
    splits skewed partitions, but only if both sides come directly from a shuffle, and a side that was just
    grouped by ``on`` would not be reshuffled. Adding the key's hash to the join condition forces that shuffle.

    ``where`` is an additional join condition.
    """
    renamed = {column: f"_parent_{column}" for column in on}
    types = dict(df.dtypes)
    parent_hash = xxhash64(
        *[col(parent).try_cast(types[column]) for column, parent in renamed.items()]
    )
    conditions = [col(column) == col(parent) for column, parent in renamed.items()]
    conditions.append(xxhash64(*on) == parent_hash)
    if where is not None:
        conditions.append(where)
    joined = df.join(
        parents.withColumnsRenamed(renamed), reduce(operator.and_, conditions), how
    )
    return joined.drop(*renamed.values())


def with_parent_id(
    df: DataFrame, key: str, parents: DataFrame, parent_key: str, output_col: str
) -> DataFrame:
    """Add the surrogate ``id`` of each row's parent as ``output_col``, or null if the parent is missing."""
    parent_ids = parents.select(col(parent_key).alias(key), col("id").alias(output_col))
    return lookup_join(df, parent_ids, [key], "left")


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, small_batch: int | None = None
) -> DataFrame:
    """Prefilter ``df`` with a broadcast semi join on key hashes, or return it unchanged if ``keys`` is large."""
    if keys.count() > (SMALL_BATCH if small_batch is None else small_batch):
        return df
    # Hashes depend on the data type, so cast both sides to the common type that a join would compare them in.
    common_schema = df.select(*keys.columns).union(keys).schema
    key_hash = xxhash64(
        *[col(field.name).cast(field.dataType) for field in common_schema]
    )
    return df.join(
        broadcast(keys.select(key_hash.alias("_hash"))),
        key_hash == col("_hash"),
        "left_semi",
    )
