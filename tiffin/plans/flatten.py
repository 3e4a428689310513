"""Flatten the nested fields of staged documents and events into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from tiffin.functions.money import round_to_cents, items_total
from tiffin.operators.constraints import with_rejection_reason
from tiffin.operators.documents import explode_with_position
from tiffin.plans import model, staging
from tiffin.plans.tables import open_layers
from tiffin.plans.views import open_views
from tiffin.session import repartition_small_scan
from tiffin.sources.outbox import parse_transactions
from tiffin.storage import TableSpec

PAYMENT_LINES = TableSpec(
    "payment_lines",
    """event_id bigint, line_no int, event_ts timestamp_ntz, user_id string, order_id string,
    order_date timestamp_ntz, product_id string, product_name string, quantity int, price decimal(14,2),
    total_sum decimal(14,2), product_cost decimal(14,2), bonus_payment decimal(14,2),
    bonus_grant decimal(14,2)""",
    key=("event_id", "line_no"),
)


def order_items(orders: DataFrame) -> DataFrame:
    """Explode orders into one row per line item, with its exact line total."""
    return explode_with_position(orders, "order_items", "line_no", "item").select(
        col("object_id").alias("order_key"),
        "line_no",
        col("item.id").alias("product_id"),
        col("item.name").alias("product_name"),
        "item.price",
        "item.quantity",
        round_to_cents(col("item.price") * col("item.quantity")).alias("line_total"),
    )


def compute_order_payments(orders: DataFrame) -> DataFrame:
    """Compute each order's item total, bonus point payment and remaining cash due."""
    totals = orders.select(
        col("object_id").alias("order_key"),
        items_total(col("order_items")).alias("items_total"),
        "bonus_payment",
    )
    return totals.withColumn(
        "cash_due",
        round_to_cents(col("items_total") - coalesce("bonus_payment", lit(0))),
    )


def explode_status_history(orders: DataFrame) -> DataFrame:
    """Return one row per status change, numbered in array order, which may not be chronological."""
    return explode_with_position(orders, "statuses", "step_no", "step").select(
        col("object_id").alias("order_key"),
        "step_no",
        "step.status",
        col("step.ts").alias("status_ts"),
        "final_status",
    )


def flatten_order_items(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Return the line items of the staged orders."""
    return order_items(open_views(spark, source_dir, root).staged(staging.ORDERS))


def flatten_order_header(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Return the user, restaurant, timestamp and status of every staged order, without validation."""
    return model.order_rows(open_views(spark, source_dir, root).staged(staging.ORDERS))


def flatten_order_payment(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Split each staged order's total into bonus points and cash."""
    return compute_order_payments(
        open_views(spark, source_dir, root).staged(staging.ORDERS)
    )


def flatten_status_history(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Return the status changes of the staged orders."""
    return explode_status_history(
        open_views(spark, source_dir, root).staged(staging.ORDERS)
    )


def flatten_menu(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Return the items of the staged menus, without validation."""
    items = model.menu_items(
        open_views(spark, source_dir, root).staged(staging.RESTAURANTS)
    )
    return items.withColumn("product_price", round_to_cents(col("product_price")))


def flatten_product_payments(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Write the typed payment lines of all bonus transactions, quarantining those that fail to parse."""
    events = open_views(spark, source_dir, root).staged(staging.EVENTS)
    parsed = parse_transactions(repartition_small_scan(events, "id"))
    table = open_layers(spark, root).staging.table(PAYMENT_LINES)
    table.replace(
        with_rejection_reason(
            parsed, col("fault"), struct("event_id", "event_ts", "body")
        )
    )
    return table.published()
