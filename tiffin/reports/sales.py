"""Sales reports by restaurant, product and day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, to_date, try_divide, when

from tiffin.functions.calendar import month_start
from tiffin.functions.money import round_to_cents
from tiffin.operators.joins import lookup_join
from tiffin.operators.merge import top_per_key
from tiffin.plans.tables import open_layers
from tiffin.plans.views import Views, open_views
from tiffin.storage import TableSpec

SALES_EXTRACT = TableSpec(
    "sales_extract",
    """event_id bigint, line_no int, order_key string, order_date date, order_status string,
    user_login string, restaurant_name string, product_name string, quantity int, total_sum decimal(14,2),
    courier_name string, delivery_ts timestamp_ntz""",
    key=("event_id", "line_no"),
)


def denormalise_sales(views: Views) -> DataFrame:
    """Enrich each sales line with its user login and its restaurant, product and courier names."""
    users = views.users().select(col("user_id").alias("user_key"), "user_login")
    restaurants = views.restaurants().select(
        col("restaurant_id").alias("restaurant_key"), "restaurant_name"
    )
    couriers = views.couriers().select(
        col("courier_id").alias("courier_key"), "courier_name"
    )
    deliveries = lookup_join(views.deliveries(), couriers, ["courier_key"])
    delivery_lookup = deliveries.select(
        col("order_id").alias("order_key"), "courier_name", "delivery_ts"
    )

    # Join on the order key first, since the sales lines were just joined to their orders on that key.
    lines = lookup_join(views.named_sales(), delivery_lookup, ["order_key"], "left")
    lines = lookup_join(
        lookup_join(lines, users, ["user_key"], "left"),
        restaurants,
        ["restaurant_key"],
        "left",
    )
    return lines.withColumn("order_date", col("order_ts").cast("date"))


def rollup_by_day(sales: DataFrame) -> DataFrame:
    """Aggregate sales by restaurant and day, by restaurant and month, by restaurant, and overall."""
    amount_columns = ("total_sum", "bonus_payment", "bonus_grant")
    # Pre-aggregate by order. Each has one restaurant, day and user, so only users then need a distinct count.
    sale_date = to_date("order_ts").alias("sale_date")
    orders = sales.groupBy("order_key", "restaurant_key", "user_key", sale_date).agg(
        F.count("*").alias("line_count"),
        *[F.sum(name).alias(name) for name in amount_columns],
    )
    totals = (
        orders.withColumn("month_start", month_start(col("sale_date")))
        .rollup("restaurant_key", "month_start", "sale_date")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("*").alias("order_count"),
            count_distinct("user_key").alias("user_count"),
            *[round_to_cents(F.sum(name)).alias(name) for name in amount_columns],
        )
    )
    grain = (
        when(col("restaurant_key").isNull(), "all")
        .when(col("month_start").isNull(), "restaurant")
        .when(col("sale_date").isNull(), "month")
        .otherwise("day")
    )
    return totals.select(grain.alias("grain"), "*")


def get_best_sellers(sales: DataFrame, count: int) -> DataFrame:
    """Return each restaurant's top ``count`` products by revenue, with their share of its total revenue."""
    # The restaurant subtotal row has a null product key and is ranked first, which avoids a second pass.
    revenue = sales.groupingSets(
        [["restaurant_key", "product_key"], ["restaurant_key"]],
        "restaurant_key",
        "product_key",
    ).agg(
        F.sum("quantity").alias("units"),
        round_to_cents(F.sum("total_sum")).alias("revenue"),
    )
    is_total = col("product_key").isNull()
    ranked = top_per_key(
        revenue,
        ["restaurant_key"],
        [is_total.desc(), desc("revenue"), "product_key"],
        count + 1,
    )

    total_revenue = F.max(when(is_total, col("revenue"))).over(
        Window.partitionBy("restaurant_key")
    )
    share = try_divide(col("revenue").cast("double"), total_revenue.cast("double"))
    return ranked.select(
        "restaurant_key",
        (col("place") - 1).alias("place"),
        "product_key",
        "units",
        "revenue",
        share.alias("revenue_share"),
    ).filter(~is_total)


def sales_star_extract(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Publish a denormalised table of sales lines for analysts, replacing the previous extract."""
    extract_table = open_layers(spark, root).marts.table(SALES_EXTRACT)
    extract_table.replace(denormalise_sales(open_views(spark, source_dir, root)))
    return extract_table.published()


def sales_rollup(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Roll up closed sales at the restaurant-day, restaurant-month, restaurant and overall grains."""
    return rollup_by_day(open_views(spark, source_dir, root).closed_sales())


def top_products_per_restaurant(
    spark: SparkSession, source_dir: str, root: str | None = None, count: int = 5
) -> DataFrame:
    """List each restaurant's best-selling products among closed sales."""
    return get_best_sellers(open_views(spark, source_dir, root).closed_sales(), count)
