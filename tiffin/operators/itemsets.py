"""Level-wise (Apriori-style) frequent itemset mining within each group of baskets.

Spark's FP-growth has one global minimum support and no limit on itemset size. Here each group has its own
minimum support, and a candidate is counted in a basket only if the two subsets that generate it are
frequent. No row ever holds more than one basket's items, regardless of group size.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
)

from tiffin.operators.joins import lookup_join
from tiffin.operators.merge import union_by_name
from tiffin.session import materialize


def find_frequent_itemsets(
    baskets: DataFrame,
    group_col: str,
    min_count: int,
    min_share: Decimal,
    max_size: int,
) -> DataFrame:
    """Return the itemsets of 2 to ``max_size`` items that meet their group's minimum support.

    ``baskets`` has ``group_col`` and ``items``, an array in which nulls and duplicates are ignored. The result
    has ``group_col``, the sorted ``items``, their ``support`` and the group's number of ``baskets``.
    """
    items = sort_array(array_distinct(array_compact("items")))
    unique_baskets = baskets.groupBy(group_col, items.alias("items")).agg(
        count("*").alias("weight")
    )
    unique_baskets = materialize(
        unique_baskets.withColumn("basket", monotonically_increasing_id())
    )
    sizes = unique_baskets.groupBy(group_col).agg(F.sum("weight").alias("baskets"))

    basket_cols = ("basket", group_col, "baskets", "weight")
    occurrences = lookup_join(unique_baskets, sizes, [group_col]).select(
        *basket_cols, explode("items").alias("item")
    )
    occurrences = occurrences.select(*basket_cols, array("item").alias("items"))
    is_frequent = (col("support") >= min_count) & (
        col("support") >= col("baskets") * lit(min_share)
    )

    itemsets_by_size = []
    for size in range(1, max_size + 1):
        support_counts = occurrences.groupBy(group_col, "items", "baskets").agg(
            F.sum("weight").alias("support")
        )
        frequent = support_counts.filter(is_frequent)
        if size < max_size:
            frequent = materialize(frequent)
            occurrences = _extend_itemsets(
                lookup_join(occurrences, frequent, [group_col, "items"], "left_semi"),
                basket_cols,
                size,
            )
        itemsets_by_size.append(frequent)
    return union_by_name(itemsets_by_size).filter(F.size("items") > 1)


def _extend_itemsets(
    occurrences: DataFrame, basket_cols: tuple[str, ...], size: int
) -> DataFrame:
    """Generate candidates from pairs of a basket's frequent itemsets that differ only in their last item."""
    prefix = F.slice("items", 1, size - 1)
    last_item = element_at("items", size)
    prefix_groups = occurrences.groupBy(*basket_cols, prefix.alias("stem")).agg(
        sort_array(collect_list(last_item)).alias("ends")
    )
    prefix_groups = materialize(prefix_groups.filter(F.size("ends") > 1))
    return (
        prefix_groups.select("*", posexplode("ends").alias("index", "first"))
        .withColumn(
            "second", explode(F.slice("ends", col("index") + 2, F.size("ends")))
        )
        .select(*basket_cols, concat("stem", array("first", "second")).alias("items"))
    )
