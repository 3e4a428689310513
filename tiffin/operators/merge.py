"""Deduplicate rows by key and compute the changes that a batch makes to a stored table.

The merge operators return only the rows to write, so load cost scales with the changes, not the table size.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    broadcast,
    col,
    desc_nulls_last,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from tiffin.session import materialize

# Size of the conflicting-key bitmap in 64-bit words, regardless of the number of keys.
BITMAP_WORDS = 1 << 19


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows(**dfs: DataFrame) -> DataFrame:
    """Return a single row with each DataFrame's row count in a column named after its keyword."""
    origins = union_by_name(
        df.select(lit(name).alias("origin")) for name, df in dfs.items()
    )
    return origins.selectExpr(
        *[f"count_if(origin = '{name}') AS {name}" for name in dfs]
    )


def top_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows per key, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so each input partition sends at most ``count`` rows
    per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= count)


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the smallest ``order`` values. Null counts as largest."""
    return top_per_key(df, key, [asc_nulls_last(column) for column in order], 1).drop(
        "place"
    )


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the largest ``order`` values. Null counts as smallest."""
    return top_per_key(df, key, [desc_nulls_last(column) for column in order], 1).drop(
        "place"
    )


def split_merge_candidates(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], words: int = BITMAP_WORDS
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return batch rows with definitely new, unique keys, the other batch rows, and stored rows that may conflict.

    Only the last two need merging, and only key hashes are shuffled to find them. A key whose bit collides with
    a conflicting key's is merged too, so false positives cost time but never change the result.
    """
    key_hash = xxhash64(
        *[col(name).try_cast(stored.schema[name].dataType) for name in key]
    )
    word_index = pmod(shiftright("_digest", 6), lit(words))
    bit_mask = expr("shiftleft(1L, cast(_digest & 63 AS int))")
    batch, stored = batch.withColumn("_digest", key_hash), stored.withColumn(
        "_digest", key_hash
    )

    hashes = batch.selectExpr("_digest", "true AS is_new").union(
        stored.selectExpr("_digest", "false")
    )
    hash_counts = hashes.groupBy("_digest").agg(
        F.count("*").alias("holders"), F.max("is_new").alias("is_new")
    )
    conflicts = hash_counts.filter("is_new AND holders > 1").groupBy(
        word_index.alias("_word")
    )
    bitmap = broadcast(materialize(conflicts.agg(bit_or(bit_mask).alias("_bits"))))
    in_bitmap = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    join_specs = (batch, "left_anti"), (batch, "left_semi"), (stored, "left_semi")
    return tuple(
        df.join(bitmap, in_bitmap, how).drop("_digest") for df, how in join_specs
    )


def insert_if_absent(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``stored`` (first write wins)."""
    return batch.join(stored.select(*key), list(key), "left_anti")


def with_existing_ids(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Set each batch row's ``id`` to the one stored for its key, or null for a new key."""
    return batch.drop("id").join(stored.select(*key, "id"), list(key), "left")


def upsert(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], newer: str | None = None
) -> DataFrame:
    """Return the rows of ``batch`` (one per key) to insert or update, with ``id`` as in `with_existing_ids`.

    An existing key is updated if its ``newer`` column is strictly greater than the stored value or,
    without ``newer``, if any value differs. The whole row is replaced, so nulls overwrite too.
    """
    compared = (
        col(newer)
        if newer
        else struct(*[name for name in batch.columns if name not in key])
    )
    joined = batch.join(
        stored.select(*key, "id", compared.alias("_stored")), list(key), "left"
    )
    should_update = compared > col("_stored") if newer else compared != col("_stored")
    return joined.filter(col("id").isNull() | should_update).drop("_stored")


def merge_aggregates(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], measures: Sequence[Column]
) -> DataFrame:
    """Return updated aggregates for the keys in ``batch``. Keys must not be null.

    ``measures`` must be re-aggregatable over stored totals and new rows, like sum, min and max.
    """
    affected = stored.join(batch.select(*key).distinct(), list(key), "left_semi")
    return union_by_name([batch, affected]).groupBy(*key).agg(*measures)
