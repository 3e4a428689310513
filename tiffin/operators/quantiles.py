"""Exact order statistics for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from tiffin.operators.joins import lookup_join
from tiffin.operators.running import running_sum


def exact_percentiles(
    df: DataFrame,
    key: Sequence[str],
    value_col: str,
    id_col: str,
    percentiles: Mapping[str, int],
    *measures: Column,
) -> DataFrame:
    """Compute the named percentiles of ``value_col`` per ``key``, along with any additional ``measures``.

    Uses the nearest-rank method: percentile p of n values is at ascending rank ceil(n * p / 100). Values must
    not be null. Spark's built-in exact percentile holds a whole group in one task's memory, whereas this ranks
    values with a distributed sort, using the unique ``id_col`` to spread ties across partitions.
    """
    ranked = running_sum(df, key, [value_col, id_col], lit(1), "_rank").withColumn(
        "_group", struct(*key)
    )
    group_sizes = ranked.groupBy("_group").agg(count("*").alias("_size"))
    percentile_exprs = [
        F.min(when(col("_rank") * 100 >= col("_size") * percent, col(value_col))).alias(
            name
        )
        for name, percent in percentiles.items()
    ]
    return (
        lookup_join(ranked, group_sizes, ["_group"])
        .groupBy(*key)
        .agg(*percentile_exprs, *measures)
    )
