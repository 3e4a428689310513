"""Menu reports: version diffs, price reconciliation and frequent product sets."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, min_by, size, when

from tiffin.functions.money import round_to_cents
from tiffin.operators.constraints import passes_all_rules
from tiffin.operators.documents import explode_with_position
from tiffin.operators.itemsets import find_frequent_itemsets
from tiffin.operators.merge import first_per_key
from tiffin.operators.running import earlier_max
from tiffin.operators.versions import join_versions
from tiffin.plans.tables import CLOSED
from tiffin.plans.updates import HISTORY_TIEBREAKERS, MENU_HISTORY, all_menu_items
from tiffin.plans.views import open_views
from tiffin.sources.feeds import Feeds


def diff_menus(documents: DataFrame) -> DataFrame:
    """Return the items added, removed or changed between consecutive versions of each restaurant's menu.

    Each version is joined to the transition before it as the new side and to the one after it as the old
    side, so a single aggregation pairs each product's old and new values.
    """
    versions = first_per_key(
        documents.dropna(subset=["update_ts", "menu"]),
        ["object_id", "update_ts"],
        ["fetched_at"],
    )
    version_keys = versions.select("object_id", "update_ts")
    transitions = earlier_max(
        version_keys, ["object_id"], ["update_ts"], col("update_ts"), "previous_ts"
    ).dropna()
    diff_sides = transitions.selectExpr(
        "object_id",
        "update_ts AS step_ts",
        "stack(2, previous_ts, 'old', update_ts, 'new') AS (update_ts, side)",
    )
    items = explode_with_position(
        versions.join(diff_sides, ["object_id", "update_ts"]),
        "menu",
        "position",
        "item",
    )

    def get_first_item(side: str) -> Column:
        return min_by("item", when(col("side") == side, col("position"))).alias(side)

    item_pairs = (
        items.filter("item.id IS NOT NULL")
        .groupBy("object_id", "step_ts", col("item.id").alias("product_id"))
        .agg(get_first_item("old"), get_first_item("new"))
    )
    return item_pairs.filter("old IS DISTINCT FROM new").selectExpr(
        "object_id AS restaurant_key",
        "step_ts AS update_ts",
        "product_id",
        "if(old IS NULL, 'added', if(new IS NULL, 'removed', 'changed')) AS change_kind",
        "old.name AS old_name",
        "new.name AS new_name",
        "old.price AS old_price",
        "new.price AS new_price",
    )


def compare_with_menu_prices(
    payment_lines: DataFrame, documents: DataFrame
) -> DataFrame:
    """Join each payment line to the menu price as of its order date and compute the overcharge."""
    valid_items = all_menu_items(documents).filter(passes_all_rules(MENU_HISTORY.rules))
    price_history = first_per_key(
        valid_items, MENU_HISTORY.key, HISTORY_TIEBREAKERS
    ).select(
        "product_id",
        "active_from",
        col("product_price").cast("decimal(14,2)").alias("menu_price"),
    )
    priced_lines = join_versions(
        payment_lines.dropna(subset=["product_id", "order_date"]),
        price_history,
        "product_id",
        "order_date",
    )
    overcharge = round_to_cents(
        (col("price") - col("menu_price")) * col("quantity")
    ).alias("overcharge")
    return priced_lines.select(
        "event_id",
        "line_no",
        "product_id",
        "active_from",
        "quantity",
        "price",
        "menu_price",
        overcharge,
    )


def find_set_meal_candidates(
    orders: DataFrame,
    min_orders: int = 5,
    min_share: Decimal = Decimal("0.02"),
    max_size: int = 4,
) -> DataFrame:
    """Find the product sets that meet the minimum support in each restaurant's closed orders."""
    closed_orders = orders.filter(
        (col("final_status") == CLOSED) & col("restaurant.id").isNotNull()
    )
    baskets = closed_orders.select(
        col("restaurant.id").alias("restaurant_key"),
        col("order_items.id").alias("items"),
    )
    return find_frequent_itemsets(
        baskets, "restaurant_key", min_orders, min_share, max_size
    ).select(
        "restaurant_key",
        array_join("items", ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("support").alias("order_count"),
        col("baskets").alias("restaurant_orders"),
    )


def menu_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """List what changed between successive versions of each restaurant's menu."""
    return diff_menus(Feeds(spark, source_dir)["restaurant_docs"])


def sales_at_menu_price(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Report each payment line's overcharge or undercharge against the menu price at order time."""
    views = open_views(spark, source_dir, root)
    return compare_with_menu_prices(
        views.payment_lines(), views.feeds["restaurant_docs"]
    )


def frequent_product_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the products that are often ordered together at each restaurant."""
    return find_set_meal_candidates(open_views(spark, source_dir).latest_orders())
