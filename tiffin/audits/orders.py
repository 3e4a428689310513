"""Audits for orders where the restaurant is underpaid, overpaid, or paid an amount that differs from the order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    collect_list,
    count,
    greatest,
    least,
    lit,
    min_by,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from tiffin.functions.json import as_json
from tiffin.functions.money import round_to_cents, items_total, restaurant_reward, total
from tiffin.operators.joins import lookup_join
from tiffin.operators.merge import union_by_name
from tiffin.plans import staging
from tiffin.plans.tables import CANCELLED, CLOSED
from tiffin.plans.views import Views, open_views
from tiffin.session import materialize


def find_unsettled_orders(views: Views) -> DataFrame:
    """Return closed orders with no settled sales, along with the first pipeline stage that dropped each one."""
    views.keep_documents()
    views.keep_payment_lines()
    closed_orders = views.latest_orders().filter(F.col("final_status") == CLOSED)
    # Union the stages and aggregate once by order to avoid a join per stage.
    stage_dfs = [
        closed_orders.select(
            F.col("object_id").alias("order_key"),
            F.col("restaurant.id").alias("restaurant_key"),
            items_total(F.col("order_items")).alias("items_total"),
        ),
        views.staged(staging.ORDERS).select(
            F.col("object_id").alias("order_key"),
            F.col("final_status").eqNullSafe(CLOSED).alias("staged_closed"),
        ),
        views.orders().selectExpr("order_key", "true AS loaded"),
        views.payment_lines().selectExpr("order_id AS order_key", "true AS paid"),
        views.sales().selectExpr("order_key", "true AS sold"),
    ]
    reason = (
        when(F.col("staged_closed").isNull(), "not_staged")
        .when(~F.col("staged_closed"), "stale_status")
        .when(F.col("loaded").isNull(), "not_loaded")
        .when(F.col("paid").isNull(), "no_event")
        .when(F.col("sold").isNull(), "no_sales")
    )
    stages = union_by_name(stage_dfs)
    order_flags = stages.groupBy("order_key").agg(
        *[F.max(name).alias(name) for name in stages.columns[1:]]
    )
    with_reason = order_flags.select(
        "order_key", "restaurant_key", reason.alias("reason"), "items_total"
    )
    return with_reason.dropna(subset=["items_total", "reason"])


def find_late_cancellations(
    closed_sales: DataFrame, latest_orders: DataFrame
) -> DataFrame:
    """Return settled orders whose latest version is cancelled, with the reward already paid for each."""
    cancelled_orders = latest_orders.filter(F.col("final_status") == CANCELLED).select(
        F.col("object_id").alias("order_key"), F.col("update_ts").alias("cancelled_ts")
    )
    return (
        lookup_join(closed_sales, cancelled_orders, ["order_key"])
        .groupBy("order_key", "restaurant_key", "order_ts", "cancelled_ts")
        .agg(
            count("*").alias("line_count"),
            round_to_cents(F.sum("total_sum")).alias("total_sum"),
            round_to_cents(
                restaurant_reward(F.sum("total_sum"), F.sum("bonus_payment"))
            ).alias("reward_to_recover"),
        )
    )


def find_duplicate_transactions(payment_lines: DataFrame) -> DataFrame:
    """Return each order's transactions after the first, flagging those whose lines match the first's."""
    # An event's lines come from a single source row, so the collected list is no larger than that row.
    line_struct = struct(
        "line_no", "product_id", "quantity", "price", "bonus_payment", "bonus_grant"
    )
    digest = sha2(as_json(sort_array(collect_list(line_struct))), 256)
    events = materialize(
        payment_lines.filter("order_id IS NOT NULL")
        .groupBy("event_id", "order_id")
        .agg(
            count("*").alias("line_count"),
            round_to_cents(total("total_sum")).alias("total_sum"),
            digest.alias("digest"),
        )
    )
    first_events = events.groupBy("order_id").agg(
        F.min("event_id").alias("first_event_id"),
        min_by("digest", "event_id").alias("first_digest"),
        count("*").alias("events"),
    )
    same_lines = (F.col("digest") == F.col("first_digest")).alias("same_lines")
    duplicates = lookup_join(
        events, first_events.filter("events > 1"), ["order_id"]
    ).filter("event_id > first_event_id")
    return duplicates.select(
        "event_id", "order_id", "first_event_id", "line_count", "total_sum", same_lines
    )


def reconcile_amounts(
    latest_orders: DataFrame, payment_lines: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Compare each order's amount across the three sources and label it match, mismatch or incomplete."""
    amount_cols = ("items_total", "events_total", "delivery_total")
    source_amounts = [
        latest_orders.select(
            F.col("object_id").alias("order_id"),
            "final_status",
            items_total(F.col("order_items")).alias("items_total"),
        ),
        payment_lines.select(
            "order_id", coalesce("total_sum", lit(0)).alias("events_total")
        ),
        deliveries.select(
            "order_id", round_to_cents(F.col("order_sum")).alias("delivery_total")
        ),
    ]
    match_status = (
        when(greatest(*amount_cols) != least(*amount_cols), "mismatch")
        .when(size(array_compact(array(*amount_cols))) < len(amount_cols), "incomplete")
        .otherwise("match")
    )
    return (
        union_by_name(source_amounts)
        .filter("order_id IS NOT NULL")
        .groupBy(F.col("order_id").alias("order_key"))
        .agg(
            F.max("final_status").alias("final_status"),
            *[round_to_cents(F.sum(col)).alias(col) for col in amount_cols]
        )
        .withColumn("verdict", match_status)
    )


def unsettled_orders(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """List the closed orders for which the restaurant will never be paid."""
    return find_unsettled_orders(open_views(spark, source_dir, root))


def cancelled_after_close(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """List the orders that were settled as closed but later cancelled."""
    views = open_views(spark, source_dir, root)
    return find_late_cancellations(views.closed_sales(), views.latest_orders())


def resent_payment_events(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """List the duplicate transactions that the settlement would pay twice."""
    return find_duplicate_transactions(
        open_views(spark, source_dir, root).payment_lines()
    )


def order_amount_reconciliation(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Compare each order's amount across the order system, the loyalty events and the delivery service."""
    views = open_views(spark, source_dir, root)
    return reconcile_amounts(
        views.latest_orders(), views.payment_lines(), views.staged_deliveries()
    )
