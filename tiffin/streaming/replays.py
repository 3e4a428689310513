"""Entry points that replay the history in ``source_dir`` through a streaming job and return its result.

Each feed is partitioned by arrival time and moved into a landing zone one partition at a time, with its rows
unchanged. The job stops after each partition and resumes from its checkpoint for the next.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.calendar import run_number
from tiffin.functions.money import round_to_cents, courier_payout, restaurant_reward
from tiffin.operators.running import running_sum
from tiffin.plans import staging, tables
from tiffin.plans.replays import DEFAULT_CUTOFFS
from tiffin.plans.runs import build
from tiffin.plans.staging import StagingLoad
from tiffin.plans.tables import Layers, open_layers
from tiffin.plans.updates import MENU_HISTORY
from tiffin.session import new_workspace
from tiffin.sources.feeds import Feeds
from tiffin.storage.folder import StorageFolder
from tiffin.streaming import followers, jobs
from tiffin.streaming.inbox import LandingZone


def replay(
    spark: SparkSession,
    source_dir: str,
    job: Callable[[LandingZone, Layers], StreamingQuery | list[StreamingQuery]],
    loads: Sequence[StagingLoad],
    layers: Layers | None = None,
    cuts: Sequence[datetime] = DEFAULT_CUTOFFS,
) -> Layers:
    """Replay the feeds for ``loads`` through ``job`` into ``layers``, creating new layers if none are given."""
    layers = layers or open_layers(spark)
    feeds = Feeds(spark, source_dir)
    workspace = StorageFolder(spark, new_workspace(spark))
    for load in loads:
        feed_df = feeds[load.feed].withColumn(
            "part", run_number(col(load.arrival_column), cuts)
        )
        feed_df.write.partitionBy("part").parquet(
            workspace.path(f"history/{load.feed}"), compression="zstd"
        )
        workspace.create(f"inbox/{load.feed}")

    for partition in range(1, len(cuts) + 2):
        for load in loads:
            partition_path = f"history/{load.feed}/part={partition}"
            if workspace.exists(partition_path):
                workspace.move(partition_path, f"inbox/{load.feed}/{partition}")
        queries = job(LandingZone(spark, workspace.path("inbox")), layers)
        for query in queries if isinstance(queries, list) else [queries]:
            query.awaitTermination()
    return layers


def stream_stage_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the outbox into staging and summarize the staged events by date and type."""
    layers = replay(spark, source_dir, jobs.stage_events, [staging.EVENTS])
    events_df = layers.staging.table(tables.STG_EVENTS).read()
    return events_df.groupBy(to_date("event_ts").alias("event_date"), "event_type").agg(
        count("*").alias("event_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.sum(length("event_value")).alias("body_chars"),
    )


def stream_stage_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the delivery feed into staging and return the deliveries, deduplicated by order."""
    layers = replay(spark, source_dir, jobs.stage_deliveries, [staging.DELIVERIES])
    return layers.staging.table(tables.STG_DELIVERIES).read().drop("id", "load_batch")


def stream_current_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the stream of order versions and return each order's current state."""
    layers = replay(spark, source_dir, jobs.track_orders, [staging.ORDERS])
    return layers.warehouse.table(jobs.CURRENT_ORDERS).published()


def stream_product_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the restaurant stream and return the menu history with per-product version numbers."""
    history_table = replay(
        spark, source_dir, jobs.track_menus, [staging.RESTAURANTS]
    ).warehouse.table(MENU_HISTORY)
    versions_df = running_sum(
        history_table.published(), ["product_id"], ["active_from"], lit(1), "version_no"
    )
    return versions_df.select(
        "product_id",
        "active_from",
        "active_to",
        col("version_no").cast("int"),
        "restaurant_key",
        "product_name",
        "product_price",
    )


def stream_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the dimensions, stream the outbox into the sales fact table, and return the amount due per restaurant."""
    layers = build([tables.ORDERS, tables.PRODUCTS], spark, source_dir)
    replay(spark, source_dir, jobs.track_sales, [staging.EVENTS], layers)
    totals_table = layers.marts.table(jobs.RESTAURANT_TOTALS)
    reward_due = round_to_cents(
        restaurant_reward(col("total_sum"), col("bonus_payment"))
    ).alias("reward_due")
    return totals_table.read().select(
        "restaurant_key",
        "line_count",
        "total_sum",
        "bonus_payment",
        reward_due,
        "last_event_id",
    )


def stream_courier_earnings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the delivery stream and return each courier's monthly earnings."""
    layers = replay(
        spark, source_dir, jobs.track_courier_earnings, [staging.DELIVERIES]
    )
    totals_table = layers.marts.table(jobs.COURIER_TOTALS)
    earnings, tips = col("earnings"), col("tips")
    return totals_table.published().withColumns(
        {
            "earnings": round_to_cents(earnings),
            "tips": round_to_cents(tips),
            "payout": round_to_cents(courier_payout(earnings, tips)),
        }
    )


def stream_hourly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the outbox stream and return hourly sales totals."""
    layers = replay(spark, source_dir, jobs.track_hourly_sales, [staging.EVENTS])
    return layers.marts.table(jobs.HOURLY_SALES).published()


def stream_payment_delivery_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join the delivery and payment streams and return the payment count per delivery, or zero if unmatched."""
    layers = replay(
        spark, source_dir, jobs.match_payments, [staging.DELIVERIES, staging.EVENTS]
    )
    payment_counts_df = (
        layers.marts.table(jobs.PAYMENT_MATCHES)
        .read()
        .groupBy("order_id")
        .agg(
            count("*").alias("payment_count"), F.min("event_id").alias("first_event_id")
        )
    )
    deliveries_df = (
        layers.staging.table(tables.STG_DELIVERIES)
        .read()
        .select("order_id", "courier_id", "delivery_ts")
    )
    return deliveries_df.join(payment_counts_df, "order_id", "left").fillna(
        {"payment_count": 0}
    )


def run_streaming_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the users, stream five feeds concurrently into the warehouse, and return all amounts due."""
    layers = build([tables.USERS], spark, source_dir)
    replay(spark, source_dir, jobs.keep_current, followers.WAREHOUSE.loads, layers)
    return followers.get_amounts_due(layers)
