"""Generate integer ids without a central sequence.

All three strategies produce unique ids greater than ``after``. In order of increasing cost:

- `assign_row_ids` for rows that no foreign key references;
- `assign_surrogate_ids` where ids must be deterministic across rebuilds;
- `assign_consecutive_ids` where ids must follow a sort order.
"""

import json
from collections.abc import Sequence
from itertools import accumulate
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

from tiffin.session import materialize

# Number of hash buckets for surrogate ids, each with its own counter. Buckets stay small even at 10^11 keys.
_COUNTERS = 65_536

# monotonically_increasing_id() stores the row index in the lower 33 bits and the partition id in the upper bits.
_INDEX_BITS = 33

# Ranges are hash-partitioned, so several per partition are needed to balance the load.
_RANGES_PER_PARTITION = 8


def assign_row_ids(df: DataFrame, after: int) -> DataFrame:
    """Fill ``id`` without a shuffle. The values depend on the partitioning, so write them immediately."""
    return _fill_ids(df, monotonically_increasing_id() + (after + 1))


def assign_surrogate_ids(df: DataFrame, key: Sequence[str], after: int) -> DataFrame:
    """Fill ``id`` with values that depend only on the batch's unique keys, in one balanced shuffle."""
    bucket = pmod(xxhash64(*key), lit(_COUNTERS))
    row_index = (
        row_number().over(Window.partitionBy(bucket).orderBy(*key)).cast("bigint") - 1
    )
    return _fill_ids(df, row_index * _COUNTERS + bucket + (after + 1))


def assign_consecutive_ids(
    df: DataFrame, after: int, by: Sequence[str] = ()
) -> DataFrame:
    """Assign consecutive ids in global sort order, starting at ``after + 1``.

    Each range numbers its own rows, offset by the row count of the preceding ranges. By default the order
    comes from a prior ``orderBy``, which requires materialising the rows. For stored rows, avoid that by
    passing the sort columns in ``by``, the first of which must be numeric and non-null.
    """
    partitioned = _partition_by_quantiles(df, by) if by else _partition_by_sort(df)

    # Only one count per range is collected to the driver.
    rows_per_range = dict(partitioned.groupBy("_range").count().collect())
    sizes = [
        rows_per_range.get(range_id, 0)
        for range_id in range(max(rows_per_range, default=0))
    ]
    first_ids = from_json(
        lit(json.dumps(list(accumulate(sizes, initial=after + 1)))), "array<bigint>"
    )
    new_id = get(first_ids, col("_range")) + col("_index")
    return partitioned.withColumn("id", new_id).drop("_range", "_index")


def _partition_by_sort(sorted_df: DataFrame) -> DataFrame:
    """Index rows within sort partitions. Materialise them, since a sort resamples its bounds for each plan."""
    indexed = materialize(
        sorted_df.withColumn("_position", monotonically_increasing_id())
    )
    partition = shiftright("_position", _INDEX_BITS).cast("int")
    index = col("_position") % (1 << _INDEX_BITS)
    return indexed.withColumns({"_range": partition, "_index": index}).drop("_position")


def _partition_by_quantiles(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Index rows within quantile ranges. The bounds are fixed in the plan and affect load balance, not ids."""
    num_ranges = _RANGES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bounds = df.approxQuantile(
        by[0], [i / num_ranges for i in range(1, num_ranges)], 0.25 / num_ranges
    )
    bucketizer = Bucketizer(
        splits=[-inf, *sorted(set(bounds or [0.0])), inf],
        inputCol=by[0],
        outputCol="_range",
    )
    bucketed = bucketizer.transform(df).withColumn("_range", col("_range").cast("int"))
    return bucketed.withColumn(
        "_index", row_number().over(Window.partitionBy("_range").orderBy(*by)) - 1
    )


def _fill_ids(df: DataFrame, new_id: Column) -> DataFrame:
    return df.withColumn("id", coalesce("id", new_id) if "id" in df.columns else new_id)
