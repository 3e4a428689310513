"""Entry points that load tables from the feeds in ``source_dir`` and return the stored results.

Tables are stored under ``root``. Calling an entry point again with the same ``root`` runs an incremental
load. If ``root`` is omitted, the load starts from empty tables in a new workspace in the cluster's shared
directory.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    array_sort,
    col,
    json_object_keys,
    lit,
)

from tiffin.operators.merge import union_by_name, count_rows
from tiffin.plans import marts, staging, tables, warehouse
from tiffin.plans.options import DEFAULT_OPTIONS, LoadOptions
from tiffin.plans.staging import StagingLoad
from tiffin.plans.tables import Layers, open_layers
from tiffin.sources.feeds import Feeds
from tiffin.sources.outbox import UNREADABLE_BODY
from tiffin.storage import Table, TableSpec
from tiffin.storage.spec import column_types

# Default settlement run time. It is a constant because jobs never read the system clock.
DEFAULT_RUN_TIME = datetime(2024, 2, 10, 8, 30)

DELIVERY_FEEDS = (staging.DELIVERIES, staging.COURIERS)
ORDER_FEEDS = (staging.ORDERS, staging.RESTAURANTS, staging.USERS)
SALES_FEEDS = (*ORDER_FEEDS, staging.EVENTS)

# The upstream feeds of each warehouse table.
FEEDS_BY_TABLE = {
    tables.RESTAURANTS: (staging.RESTAURANTS,),
    tables.CALENDAR: (staging.ORDERS, staging.DELIVERIES),
    tables.USERS: (staging.USERS,),
    tables.COURIERS: (staging.COURIERS,),
    tables.DELIVERIES: DELIVERY_FEEDS,
    tables.PRODUCTS: (staging.RESTAURANTS,),
    tables.ORDERS: ORDER_FEEDS,
    tables.SALES: SALES_FEEDS,
}


def build(
    targets: Sequence[TableSpec],
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> Layers:
    """Stage the feeds required by ``targets``, then load the target tables and their dependencies."""
    layers = open_layers(spark, root)
    loads = [
        load
        for load in staging.LOADS
        if any(load in FEEDS_BY_TABLE[spec] for spec in targets)
    ]
    staging.stage_all(Feeds(spark, source_dir), layers.staging, loads, options)
    warehouse.load_warehouse(layers.staging, layers.warehouse, targets, options)
    return layers


def _staged(
    load: StagingLoad,
    spark: SparkSession,
    source_dir: str,
    root: str | None,
    options: LoadOptions,
    *from_payload: Column | str,
) -> DataFrame:
    source_df = Feeds(spark, source_dir)[load.feed]
    layer = open_layers(spark, root).staging
    staged_df = staging.stage(load, source_df, layer, options).table.read()
    return load.opened(staged_df).select(
        *column_types(load.table.columns), *from_payload
    )


def _build_and_read_table(
    spec: TableSpec,
    spark: SparkSession,
    source_dir: str,
    root: str | None,
    options: LoadOptions,
) -> DataFrame:
    return (
        build([spec], spark, source_dir, root, options)
        .warehouse.table(spec)
        .published()
    )


# Staging


def stg_bonus_ranks(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Stage new loyalty ranks, preserving their source ids."""
    return _staged(staging.RANKS, spark, source_dir, root, options)


def stg_bonus_users(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Stage new loyalty members with surrogate keys.

    The cursor tracks ``source_id``, so gaps in the source ids do not cause rows to be reloaded.
    """
    return _staged(staging.MEMBERS, spark, source_dir, root, options)


def stg_bonus_events(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Stage new outbox events of every type, preserving their ids and payloads."""
    return _staged(staging.EVENTS, spark, source_dir, root, options)


def stg_orders(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Stage each order's first version as an envelope, and return it with its date, status and item count."""
    payload_columns = (
        "order_date",
        "final_status",
        array_size("order_items").alias("item_count"),
    )
    return _staged(staging.ORDERS, spark, source_dir, root, options, *payload_columns)


def stg_restaurants(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Stage each restaurant's first version as an envelope, and return it with its name and menu size."""
    payload_columns = "restaurant_name", array_size("menu").alias("menu_size")
    return _staged(
        staging.RESTAURANTS, spark, source_dir, root, options, *payload_columns
    )


def stg_users(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Stage each user's first version regardless of schema, and return it with its payload field names."""
    field_names = array_join(array_sort(json_object_keys("object_value")), ",")
    return _staged(staging.USERS, spark, source_dir, root, options).withColumn(
        "field_names", field_names
    )


def stg_couriers(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Stage the courier list, keeping the first name seen for each courier."""
    return _staged(staging.COURIERS, spark, source_dir, root, options)


def stg_deliveries(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Cast and validate the delivery feed, and stage the first delivery of each order."""
    return _staged(staging.DELIVERIES, spark, source_dir, root, options)


def run_staging(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Run all staging loads, and return rejected, old, duplicate and loaded row counts per source."""
    feeds = Feeds(spark, source_dir)
    runs = staging.stage_all(feeds, open_layers(spark, root).staging, options=options)
    return union_by_name(run.account_for(feeds[run.load.feed]) for run in runs)


# Dimensions and facts


def dim_restaurants(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load the restaurant dimension from staged documents."""
    return _build_and_read_table(tables.RESTAURANTS, spark, source_dir, root, options)


def dim_timestamps(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load the calendar dimension, with one row for each second in which an order was placed or delivered."""
    return _build_and_read_table(tables.CALENDAR, spark, source_dir, root, options)


def dim_users(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load the user dimension, keeping the most recently updated user for each login."""
    return _build_and_read_table(tables.USERS, spark, source_dir, root, options)


def dim_couriers(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load the courier dimension, inserting new couriers without updating existing names."""
    return _build_and_read_table(tables.COURIERS, spark, source_dir, root, options)


def dim_products(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load staged menus as product versions with validity intervals (SCD Type 2)."""
    return _build_and_read_table(tables.PRODUCTS, spark, source_dir, root, options)


def dim_orders(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load each staged order once, with foreign keys to the user, restaurant and calendar dimensions."""
    return _build_and_read_table(tables.ORDERS, spark, source_dir, root, options)


def fact_deliveries(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load staged deliveries as facts, with foreign keys to the courier and calendar dimensions."""
    return _build_and_read_table(tables.DELIVERIES, spark, source_dir, root, options)


def fact_product_sales(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load staged bonus transaction line items, with foreign keys to their order and product version."""
    return _build_and_read_table(tables.SALES, spark, source_dir, root, options)


def run_warehouse(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load all dimensions and facts, and return stored, rejected and pending row counts per table."""
    layers = build(list(FEEDS_BY_TABLE), spark, source_dir, root, options)
    return union_by_name(
        _row_counts(layers.warehouse.table(spec)) for spec in FEEDS_BY_TABLE
    )


def _row_counts(table: Table) -> DataFrame:
    # Exclude unparseable transactions: they are quarantined too, but never produced rows for this table.
    rejected_df = table.rejected().filter(col("reason") != UNREADABLE_BODY)
    counts_df = count_rows(
        rows_loaded=table.read(),
        rows_rejected=rejected_df,
        rows_pending=table.pending(),
    )
    return counts_df.select(lit(table.spec.name).alias("job"), "*")


# Marts


def mart_courier_ledger(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Calculate each courier's payout for the month before ``as_of``, and return the ledger."""
    layers = build([tables.DELIVERIES], spark, source_dir, root, options)
    ledger = marts.load_courier_ledger(
        layers.warehouse, layers.marts, as_of, on_violation=options.on_violation
    )
    return ledger.published()


def mart_restaurant_settlement(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Calculate each restaurant's payout since the previous settlement, and return the report."""
    layers = build([tables.SALES], spark, source_dir, root, options)
    report = marts.load_restaurant_settlement(
        layers.warehouse, layers.marts, as_of, on_violation=options.on_violation
    )
    return report.published()


def courier_ledger_backfill(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Rebuild the courier ledger for every month in the warehouse."""
    layers = build([tables.DELIVERIES], spark, source_dir, root, options)
    ledger = marts.rebuild_courier_ledger(
        layers.warehouse, layers.marts, on_violation=options.on_violation
    )
    return ledger.published().drop("courier_id")


def run_month_end(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load all three layers, and return all courier and restaurant payouts at ``as_of``."""
    layers = open_layers(spark, root)
    staging.stage_all(Feeds(spark, source_dir), layers.staging, options=options)
    warehouse.load_warehouse(layers.staging, layers.warehouse, options=options)
    return marts.settle_month(
        layers.warehouse, layers.marts, as_of, options.on_violation
    )
