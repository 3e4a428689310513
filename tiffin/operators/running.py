"""Running aggregates over groups of any size.

A plain window processes a whole group in one task. Here the rows are range-partitioned by key and order,
so a skewed group spans many partitions. Each partition computes its own window, then combines the result
with the aggregate of the group's preceding partitions.

``order`` must be unique within a key. An empty key treats the whole table as one group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    spark_partition_id,
    struct,
)

from tiffin.session import materialize


def running_sum(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the cumulative sum of ``value``, including the current row."""
    return _with_running_aggregate(
        rows, key, order, name, value, F.sum, _null_safe_add, Window.currentRow
    )


def earlier_max(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the maximum ``value`` over the preceding rows, or null for a group's first row."""
    return _with_running_aggregate(rows, key, order, name, value, F.max, greatest, -1)


def later_min(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the minimum ``value`` over the following rows, or null for a group's last row."""
    return _with_running_aggregate(
        rows, key, [desc(column) for column in order], name, value, F.min, least, -1
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def _with_running_aggregate(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    name: str,
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    frame_end: int,
) -> DataFrame:
    # Range bounds are sampled, so materialise the partitions to keep them stable across both reads.
    partitioned = materialize(
        rows.repartitionByRange(*key, *order).withColumn("_slice", spark_partition_id())
    )
    partitioned = partitioned.withColumn("_part", struct(*key, "_slice"))

    # A group has at most one row per partition here, and only a partition's first group can start in an earlier
    # one. So both this window and the broadcast are bounded by the number of partitions.
    group_window = Window.partitionBy(*[f"_part.{column}" for column in key]).orderBy(
        "_part._slice"
    )
    preceding_agg = aggregate(col("_whole")).over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        partitioned.groupBy("_part")
        .agg(aggregate(value).alias("_whole"))
        .select("_part", preceding_agg.alias("_carried"))
        .filter(col("_carried").isNotNull())
    )

    local_window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return (
        partitioned.withColumn(name, aggregate(value).over(local_window))
        .join(broadcast(prefix_aggregates), "_part", "left")
        .withColumn(name, combine(col(name), col("_carried")))
        .drop("_part", "_slice", "_carried")
    )
