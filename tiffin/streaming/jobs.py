"""Streaming jobs. Each public function starts a job and returns its query or queries.

None of the jobs uses a watermark. Rows can arrive months late and keys must be unique across all history, so
state can never expire. State that grows with the data is therefore kept in tables, not in the executors' state store.

Jobs in the same application can share a warehouse, since locks serialize access to its tables. `keep_current` also
avoids reading the same feed once per job.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.calendar import truncate_to_hour
from tiffin.functions.money import total
from tiffin.operators.merge import merge_aggregates, union_by_name
from tiffin.plans import staging
from tiffin.plans.staging import StagingLoad
from tiffin.plans.tables import Layers
from tiffin.plans.updates import MENU_HISTORY, merge_menus
from tiffin.session import run_concurrently, with_shuffle_partitions
from tiffin.sources.outbox import payment_lines
from tiffin.storage import TableSpec
from tiffin.streaming import followers
from tiffin.streaming.followers import (
    COURIER_TOTALS,
    PAYMENT_MATCHES,
    RESTAURANT_TOTALS,
    DownstreamLoad,
)
from tiffin.streaming.inbox import LandingZone

CURRENT_ORDERS = TableSpec(
    "current_orders",
    """object_id string, restaurant_key string, order_date timestamp_ntz, final_status string,
    update_ts timestamp_ntz, first_fetched_at timestamp_ntz""",
    key=("object_id",),
    bookkeeping="fetched_at timestamp_ntz",
)
HOURLY_SALES = TableSpec(
    "hourly_sales",
    """hour_start timestamp_ntz, event_count bigint, line_count bigint, total_sum decimal(38,2),
    bonus_payment decimal(38,2), late_events bigint""",
    key=("hour_start",),
)

_HOURLY_PARTITIONS = 4

_LOCKS: dict[str, Lock] = {}


def keep_current(
    inbox: LandingZone,
    layers: Layers,
    following: Sequence[DownstreamLoad] = (followers.WAREHOUSE,),
) -> list[StreamingQuery]:
    """Start one staging stream per required feed, and run its downstream loads after each micro-batch.

    The streams progress independently. A row stays pending until its parent row arrives.
    """
    loads = dict.fromkeys(load for downstream in following for load in downstream.loads)
    return [_start_staging_stream(load, inbox, layers, following) for load in loads]


def stage_events(inbox: LandingZone, layers: Layers) -> StreamingQuery:
    """Deduplicate and stage outbox events, allowing IDs to arrive out of order."""
    return _start_staging_stream(staging.EVENTS, inbox, layers)


def stage_deliveries(inbox: LandingZone, layers: Layers) -> StreamingQuery:
    """Stage the first valid delivery for each order, regardless of how late it arrives."""
    return _start_staging_stream(staging.DELIVERIES, inbox, layers)


def track_orders(inbox: LandingZone, layers: Layers) -> StreamingQuery:
    """Upsert each order's latest version into `CURRENT_ORDERS`, handling out-of-order updates."""

    def to_versions(df: DataFrame) -> DataFrame:
        version = struct(
            "update_ts", "fetched_at", "restaurant_key", "order_date", "final_status"
        )
        return df.select("object_id", "first_fetched_at", version.alias("version"))

    def write_batch(batch_df: DataFrame) -> None:
        table = layers.warehouse.table(CURRENT_ORDERS)
        existing_df = table.read_for(batch_df.select("object_id"))
        incoming_df = batch_df.selectExpr(
            "*", "restaurant.id AS restaurant_key", "fetched_at AS first_fetched_at"
        )
        agg_exprs = F.max("version").alias("version"), F.min("first_fetched_at").alias(
            "first_fetched_at"
        )
        merged_df = merge_aggregates(
            to_versions(existing_df),
            to_versions(incoming_df),
            table.spec.key,
            agg_exprs,
        )
        table.upsert(merged_df.select("*", "version.*"))

    return inbox.follow(
        inbox.read("order_docs"), CURRENT_ORDERS.name, layers.warehouse, write_batch
    )


def track_menus(inbox: LandingZone, layers: Layers) -> StreamingQuery:
    """Maintain the menu history. A late-arriving version shortens the previous version's validity interval."""

    def write_batch(batch_df: DataFrame) -> None:
        merge_menus(batch_df, layers.warehouse.table(MENU_HISTORY))

    return inbox.follow(
        inbox.read("restaurant_docs"), MENU_HISTORY.name, layers.warehouse, write_batch
    )


def track_sales(inbox: LandingZone, layers: Layers) -> StreamingQuery:
    """Stage events, load their line items into the sales fact table, and add closed sales to `RESTAURANT_TOTALS`.

    Dimensions are re-read for each micro-batch, so pending line items load once their dimension rows arrive.
    """
    write_batch = partial(_process_batch, staging.EVENTS, layers, [followers.SALES])
    return inbox.follow(
        inbox.read("bonus_outbox"), RESTAURANT_TOTALS.name, layers.marts, write_batch
    )


def track_courier_earnings(inbox: LandingZone, layers: Layers) -> StreamingQuery:
    """Stage deliveries and add the newly staged ones to each courier's monthly totals in `COURIER_TOTALS`."""
    write_batch = partial(
        _process_batch, staging.DELIVERIES, layers, [followers.COURIER_EARNINGS]
    )
    return inbox.follow(
        inbox.read("delivery_feed"), COURIER_TOTALS.name, layers.marts, write_batch
    )


def track_hourly_sales(inbox: LandingZone, layers: Layers) -> StreamingQuery:
    """Aggregate sales into `HOURLY_SALES` by order time, updating past hours when late events arrive.

    State is one small aggregate per hour, so the state store can hold the full history. Each shuffle partition
    needs a state store and a file per micro-batch, so the query runs in a separate session with few partitions.
    """
    inbox = replace(
        inbox, spark=with_shuffle_partitions(inbox.spark, _HOURLY_PARTITIONS)
    )
    is_first_line = col("line_no") == 1
    is_late = col("event_ts") - col("order_date") > lit(followers.PAYMENT_WINDOW)
    hourly_sales_df = (
        payment_lines(staging.EVENTS.versions(inbox.read("bonus_outbox")))
        .filter("order_date IS NOT NULL")
        .groupBy(truncate_to_hour(col("order_date")).alias("hour_start"))
        .agg(
            count_if(is_first_line).alias("event_count"),
            count("*").alias("line_count"),
            total("total_sum").alias("total_sum"),
            total("bonus_payment").alias("bonus_payment"),
            count_if(is_first_line & is_late).alias("late_events"),
        )
    )

    def write_batch(updated_hours_df: DataFrame) -> None:
        layers.marts.table(HOURLY_SALES).upsert(updated_hours_df)

    return inbox.follow(hourly_sales_df, HOURLY_SALES.name, layers.marts, write_batch)


def match_payments(inbox: LandingZone, layers: Layers) -> StreamingQuery:
    """Write payment events that occur within one day of their order's delivery to `PAYMENT_MATCHES`.

    Both feeds are unioned into one query, and either side of a match may arrive first.
    """
    loads = followers.PAYMENT_MATCHING.loads
    combined_df = union_by_name(
        inbox.read(load.feed).select(struct("*").alias(load.feed)) for load in loads
    )

    def write_batch(batch_df: DataFrame) -> None:
        def stage_feed(load: StagingLoad) -> None:
            _stage_batch(
                load,
                layers,
                batch_df.filter(col(load.feed).isNotNull()).select(f"{load.feed}.*"),
            )

        run_concurrently(
            inbox.spark, {load.feed: partial(stage_feed, load) for load in loads}
        )
        _run_downstream_load(followers.PAYMENT_MATCHING, layers)

    return inbox.follow(combined_df, PAYMENT_MATCHES.name, layers.marts, write_batch)


def _start_staging_stream(
    load: StagingLoad,
    inbox: LandingZone,
    layers: Layers,
    following: Sequence[DownstreamLoad] = (),
) -> StreamingQuery:
    write_batch = partial(
        _process_batch,
        load,
        layers,
        [downstream for downstream in following if load in downstream.loads],
    )
    return inbox.follow(
        inbox.read(load.feed), load.table.name, layers.staging, write_batch
    )


def _process_batch(
    load: StagingLoad,
    layers: Layers,
    following: Sequence[DownstreamLoad],
    rows: DataFrame,
) -> None:
    _stage_batch(load, layers, rows)
    for downstream in following:
        _run_downstream_load(downstream, layers)


def _stage_batch(load: StagingLoad, layers: Layers, rows: DataFrame) -> None:
    with _get_lock(layers.staging.folder.path(load.table.name)):
        staging.StagingRun(load, layers.staging.table(load.table)).take_all(rows)


def _run_downstream_load(downstream: DownstreamLoad, layers: Layers) -> None:
    with _get_lock(layers.warehouse.folder.location):
        # Wait for in-flight staging batches so this run includes them. Otherwise their child rows would be
        # written twice, first as pending, and each feed would need a separate run.
        for load in downstream.loads:
            with _get_lock(layers.staging.folder.path(load.table.name)):
                pass
        downstream.catch_up(layers)


def _get_lock(location: str) -> Lock:
    return _LOCKS.setdefault(location, Lock())
