"""Partition a corpus into shards of equal byte size using a k-d tree over its metadata, entirely in the JVM.

Each node is split along its widest dimension at the byte-weighted median. If it has an odd number of leaves,
the split point is adjusted to keep the leaves equal in size. All nodes at a level are split together using a
range sort and a distributed prefix sum, so no node is bottlenecked on a single task. Each shard covers a
bounding box in metadata space, so readers that filter on metadata can skip most shards.

Rows with identical text are co-located in the shard of the first such row. A duplicate group may be split
only if it is larger than both the largest document and 5% of a shard. This limit is also roughly the maximum
deviation of a shard from its target size.

A row's size is the UTF-8 byte length of its text (0 if null) plus `ROW_OVERHEAD`. Null metadata sorts first,
and ties are broken by text hash and then by id. Duplicate rows each get a slot, rows with a null ``doc_id``
are dropped, and other columns are ignored. Some shards are empty if there are too few rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    element_at,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from tiffin.llm.corpus import drop_null_ids
from tiffin.llm.scratch import Scratch, store
from tiffin.operators.joins import lookup_join
from tiffin.operators.merge import first_per_key
from tiffin.operators.running import running_sum

ROW_OVERHEAD = 16

_MAX_GROUP_SHARE = 0.05


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int | None = None,
    target_bytes: int = 256 << 20,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it, ordered by ``doc_id``.

    Both are zero-based. The tree has ``shards`` leaves; if omitted, the count is derived from
    ``target_bytes``. ``dimensions`` lists the metadata columns. Numeric and temporal columns are ordered by
    value, and all others by hash. The result also includes ``doc_id``, the row's ``size``, ``text_crc32``
    and ``text_hash``.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "Sharding needs a dimension, and a positive number of shards or bytes."
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    metadata = drop_null_ids(docs).select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + ROW_OVERHEAD).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
        *[_coordinate(docs, name).alias(axis) for name, axis in zip(dimensions, axes)],
    )
    with Scratch(docs.sparkSession) as scratch:
        rows = scratch.store(
            metadata.withColumn("row_id", monotonically_increasing_id())
        )
        total_bytes, max_row_bytes, *widths = rows.agg(
            F.sum("size"), F.max("size"), *map(_axis_width, axes)
        ).first()
        shards = shards or max(math.ceil((total_bytes or 0) / target_bytes), 1)
        max_group_bytes = max(
            max_row_bytes or 0, (total_bytes or 0) / shards * _MAX_GROUP_SHARE
        )

        rows = scratch.store(_with_units(rows, axes, max_group_bytes))
        units = rows.filter("row_id = unit_id").select(
            "unit_id", "weight", "text_hash", "doc_id", *axes
        )
        units = units.withColumns({"shard": lit(0), "leaves": lit(shards)})
        for _ in range((shards - 1).bit_length()):
            units = scratch.store(_split_nodes(units, dict(zip(axes, widths))))

        assigned = scratch.store(
            lookup_join(rows.drop(*axes), units.select("unit_id", "shard"), ["unit_id"])
        )
        numbered = running_sum(
            assigned,
            ["shard"],
            ["doc_id", "text_hash", "row_id"],
            lit(1),
            "rows_so_far",
        )
        slot = (col("rows_so_far") - 1).alias("slot")
        return store(
            numbered.select("doc_id", "size", "text_crc32", "shard", slot, "text_hash")
        )


def shard_documents(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int | None = None,
    target_bytes: int = 256 << 20,
) -> DataFrame:
    """Add the ``shard`` and ``slot`` columns from `assign_shards` to ``docs``.

    Existing columns with those names are replaced. Rows with the same id and text are treated as duplicates,
    and all take their column values from one representative row.
    """
    assignments = assign_shards(docs, dimensions, shards, target_bytes)
    rows = drop_null_ids(docs).drop("shard", "slot")
    rows = rows.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    join_keys = ["doc_id", "text_hash"]
    return assignments.join(
        first_per_key(rows, join_keys, ["doc_id"]), join_keys
    ).select("row.*", "shard", "slot")


def write_shards(sharded_docs: DataFrame, location: str) -> None:
    """Write `shard_documents` output to a new directory, with one Parquet file per shard, sorted by slot."""
    sorted_docs = sharded_docs.repartitionByRange("shard").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(location)


def _coordinate(docs: DataFrame, column_name: str) -> Column:
    column = col(column_name)
    data_type = docs.select(column_name).schema[0].dataType
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return unix_micros(column.cast("timestamp")).cast("double")
    if isinstance(data_type, NumericType):
        return when(F.abs(column.cast("double")) < math.inf, column.cast("double"))
    return when(column.isNotNull(), xxhash64(column).cast("double"))


def _axis_width(axis: str) -> Column:
    return coalesce(F.max(axis) - F.min(axis), lit(0.0))


def _with_units(
    rows: DataFrame, axes: Sequence[str], max_group_bytes: float
) -> DataFrame:
    """Add ``unit_id``, the representative of each co-located group of rows, and the group's ``weight``."""
    groups = rows.groupBy("text_hash").agg(
        F.sum("size").alias("group_size"),
        min_by("row_id", struct("doc_id", *axes, "row_id")).alias("first_row"),
    )
    within_limit = col("group_size") <= max_group_bytes
    return lookup_join(rows, groups, ["text_hash"]).select(
        *rows.columns,
        when(within_limit, col("first_row")).otherwise(col("row_id")).alias("unit_id"),
        when(within_limit, col("group_size")).otherwise(col("size")).alias("weight"),
    )


def _split_nodes(units: DataFrame, global_widths: dict[str, float]) -> DataFrame:
    """Assign each unit to a child node, identified by its first ``shard`` and its number of ``leaves``."""
    axes = list(global_widths)
    relative_widths = array(
        *[_axis_width(axis) / (width or 1.0) for axis, width in global_widths.items()]
    )
    nodes = units.groupBy("shard").agg(
        F.sum("weight").alias("node_weight"), relative_widths.alias("shares")
    )
    nodes = nodes.selectExpr(
        "shard",
        "node_weight",
        "int(array_position(shares, array_max(shares))) AS widest",
    )

    projected = lookup_join(units, nodes, ["shard"]).withColumn(
        "along", element_at(array(*axes), col("widest"))
    )
    sort_keys = ["along", *axes, "text_hash", "doc_id", "unit_id"]
    cumulative = running_sum(
        projected, ["shard"], sort_keys, col("weight"), "weight_so_far"
    )

    # Choose each unit's child by its weight midpoint. Leaf nodes have no left child, so they are unchanged.
    left_leaves = shiftright("leaves", 1)
    midpoint = col("weight_so_far") - col("weight") / 2
    is_left = midpoint / col("node_weight") < left_leaves / col("leaves")
    child_columns = {
        "shard": when(is_left, col("shard")).otherwise(col("shard") + left_leaves),
        "leaves": when(is_left, left_leaves).otherwise(col("leaves") - left_leaves),
    }
    return cumulative.withColumns(child_columns).select(*units.columns)
