"""Bucket values into brackets defined by thresholds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, lit

from tiffin.operators.merge import union_by_name
from tiffin.operators.running import earlier_max, later_min

# Up to this many thresholds are inlined in the query plan to avoid a shuffle.
SMALL_THRESHOLD_COUNT = 256


def with_bracket(
    df: DataFrame,
    value_col: str,
    thresholds: DataFrame,
    inline_limit: int = SMALL_THRESHOLD_COUNT,
) -> DataFrame:
    """Add the inclusive lower and exclusive upper threshold for ``value_col``, or null where there is none.

    ``thresholds`` has a single column of the value's type, and values must not be null. The new columns
    are ``threshold`` and ``next_threshold``. Above ``inline_limit``, thresholds are unioned and sorted with ``df``.
    """
    bounds_df = thresholds.toDF("_step").dropna().distinct()
    bounds = [row[0] for row in bounds_df.limit(inline_limit + 1).collect()]
    if len(bounds) <= inline_limit:
        bounds_array = lit(bounds).cast(f"array<{bounds_df.dtypes[0][1]}>")
        lower_bound = array_max(
            F.filter(bounds_array, lambda bound: bound <= col(value_col))
        )
        upper_bound = array_min(
            F.filter(bounds_array, lambda bound: bound > col(value_col))
        )
        return df.withColumns({"threshold": lower_bound, "next_threshold": upper_bound})

    bound = col("_step")
    order = [value_col, "_is_row"]
    combined = union_by_name([df, bounds_df.withColumn(value_col, bound)]).withColumn(
        "_is_row", bound.isNull()
    )
    bucketed = later_min(
        earlier_max(combined, [], order, bound, "threshold"),
        [],
        order,
        bound,
        "next_threshold",
    )
    return bucketed.filter("_is_row").drop("_step", "_is_row")
