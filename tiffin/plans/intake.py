"""Ingestion jobs: source extraction, file imports and legacy cursor migration."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc,
    coalesce,
    col,
    desc,
    from_json,
    inline,
    lit,
    row_number,
)

from tiffin.functions.calendar import INITIAL_CURSOR, timestamp_ntz_literal
from tiffin.functions.parsing import time_text
from tiffin.operators.constraints import validate_rows
from tiffin.operators.cursors import FIRST_ID_CURSOR, is_after_cursor, high_water_mark
from tiffin.operators.merge import last_per_key, union_by_name
from tiffin.plans import staging, tables
from tiffin.plans.staging import StagingLoad
from tiffin.plans.tables import open_layers
from tiffin.sources.delivery_api import (
    COURIER_FIELDS,
    DELIVERY_FIELDS,
    read_responses,
    typed_deliveries,
)
from tiffin.sources.document_export import read_order_export
from tiffin.sources.feeds import FEED_SCHEMAS, ORDER_DOCUMENT, Feeds
from tiffin.sources.relational import JdbcTable, read_incremental
from tiffin.storage import Layer, Table, TableSpec

EXPORTED_ORDERS = TableSpec("exported_orders", ORDER_DOCUMENT)
LISTED_COURIERS = TableSpec("listed_couriers", "courier_id string, courier_name string")
REPORTED_DELIVERIES = TableSpec("reported_deliveries", tables.TYPED_DELIVERY)
VALID_DELIVERIES = TableSpec(
    "valid_deliveries", tables.TYPED_DELIVERY, rules=tables.STG_DELIVERIES.rules
)


def read_new_source_rows(
    source: DataFrame | JdbcTable, target: DataFrame, id_column: str = "id"
) -> DataFrame:
    """Read the source rows whose id is above the high-water mark of ``target``."""
    cursor = high_water_mark(target, id_column, FIRST_ID_CURSOR)
    return read_incremental(target.sparkSession, source, id_column, cursor)


def import_order_export(
    input_dir: str, layer: Layer, cursor: datetime = INITIAL_CURSOR
) -> Table:
    """Import orders updated after ``cursor`` without deduplicating, and quarantine malformed lines."""
    documents = read_order_export(layer.spark, input_dir)
    return _overwrite_table(
        layer,
        EXPORTED_ORDERS,
        documents.filter(_is_rejected() | is_after_cursor("update_ts", cursor)),
    )


def import_delivery_responses(
    input_dir: str, layer: Layer, cursor: datetime = INITIAL_CURSOR
) -> Table:
    """Import deliveries ordered after ``cursor`` as typed rows, and quarantine malformed files."""
    deliveries = typed_deliveries(
        read_responses(layer.spark, input_dir, DELIVERY_FIELDS)
    )
    return _overwrite_table(
        layer,
        REPORTED_DELIVERIES,
        deliveries.filter(_is_rejected() | is_after_cursor("order_ts", cursor)),
    )


def import_courier_responses(input_dir: str, layer: Layer) -> Table:
    """Import all couriers from the API responses, and quarantine malformed files."""
    return _overwrite_table(
        layer, LISTED_COURIERS, read_responses(layer.spark, input_dir, COURIER_FIELDS)
    )


def summarise_orders(documents: DataFrame) -> DataFrame:
    """Return each order document's header fields with its item and status counts."""
    return documents.select(
        "object_id",
        col("restaurant.id").alias("restaurant_key"),
        col("order_user.id").alias("user_key"),
        "order_date",
        array_size("order_items").alias("item_count"),
        array_size("statuses").alias("status_count"),
        "bonus_payment",
        "final_status",
        "update_ts",
    )


def get_latest_documents(
    documents: DataFrame, count: int, cursor: datetime = INITIAL_CURSOR
) -> DataFrame:
    """Return the latest version of the ``count`` most recently updated documents, ranked in ``place``."""
    latest = last_per_key(
        documents.filter(is_after_cursor("update_ts", cursor)),
        ["object_id"],
        ["update_ts", "fetched_at"],
    )
    newest_first = desc("update_ts"), asc("object_id")
    # orderBy + limit takes the top K per partition, so the single-task window only ranks the final rows.
    top_k = latest.orderBy(*newest_first).limit(count)
    return top_k.select(
        row_number().over(Window.orderBy(*newest_first)).alias("place"), "*"
    )


def migrate_legacy_cursors(feeds: Mapping[str, DataFrame], layer: Layer) -> Table:
    """Parse a legacy installation's string cursors and upsert them with each source's backlog.

    A staging load in ``layer`` that has no cursor of its own then starts from ``cursor_before``. The legacy
    column names are misleading: ``workflow_settings`` holds the job name and ``workflow_key`` its cursor.
    """
    legacy_cursors = (
        feeds["etl_settings"]
        .groupBy(col("workflow_settings").alias("job"))
        .agg(F.max(time_text(col("workflow_key"))).alias("cursor_before"))
        .dropna()
    )
    loads_by_job = {load.inherits: load for load in staging.LOADS if load.inherits}
    has_load = col("job").isin(*loads_by_job)
    cursors = dict(legacy_cursors.filter(has_load).collect())
    backlogs = [
        _compute_backlog(load, feeds[load.feed], cursors.get(job, INITIAL_CURSOR))
        for job, load in loads_by_job.items()
    ]

    table = layer.table(tables.INHERITED_CURSORS)
    table.upsert(
        union_by_name(
            [
                *backlogs,
                legacy_cursors.filter(~has_load).withColumn(
                    "cursor_after", col("cursor_before")
                ),
            ]
        )
    )
    return table


def scan_relational_incremental(
    spark: SparkSession, source_dir: str, loaded_until: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Extract new outbox rows, treating events published before ``loaded_until`` as already loaded.

    Ids are only roughly chronological, so a later event with an id below the high-water mark is skipped.
    """
    outbox = Feeds(spark, source_dir)["bonus_outbox"]
    return read_new_source_rows(
        outbox,
        target=outbox.filter(col("event_ts") < timestamp_ntz_literal(loaded_until)),
    )


def top_k_newest(spark: SparkSession, source_dir: str, count: int = 1000) -> DataFrame:
    """Return the ``count`` most recently updated orders."""
    latest_orders = get_latest_documents(Feeds(spark, source_dir)["order_docs"], count)
    return latest_orders.select("place", "object_id", "update_ts", "final_status")


def resume_from_saved_cursors(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Migrate the legacy cursors and return each source's backlog and next cursor."""
    cursor_table = migrate_legacy_cursors(
        Feeds(spark, source_dir), open_layers(spark, root).staging
    )
    return cursor_table.published().filter("rows_new IS NOT NULL")


def load_with_rejects(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Split the delivery feed into valid typed rows and rejects in one pass, and return the rejects.

    Each rejected row has its raw values and the names of all fields that failed validation.
    """
    typed = staging.DELIVERIES.typed(Feeds(spark, source_dir)["delivery_feed"])
    validated = validate_rows(typed, VALID_DELIVERIES.rules, col("raw"))
    rejects = _overwrite_table(
        open_layers(spark, root).staging, VALID_DELIVERIES, validated
    ).rejected()
    raw_row = from_json("record", FEED_SCHEMAS["delivery_feed"])
    return rejects.select(inline(array(raw_row)), col("reason").alias("reasons"))


def _compute_backlog(
    load: StagingLoad, source: DataFrame, cursor: datetime
) -> DataFrame:
    new_rows = load.typed(source).filter(is_after_cursor(load.time_column, cursor))
    if load.is_document:
        new_rows = new_rows.filter("object_id IS NOT NULL")
    return new_rows.agg(
        lit(load.inherits).alias("job"),
        timestamp_ntz_literal(cursor).alias("cursor_before"),
        F.count("*").alias("rows_new"),
        coalesce(F.max(load.time_column), timestamp_ntz_literal(cursor)).alias(
            "cursor_after"
        ),
    )


def _is_rejected() -> Column:
    return col("reason").isNotNull()


def _overwrite_table(layer: Layer, spec: TableSpec, validated: DataFrame) -> Table:
    table = layer.table(spec)
    table.replace(validated)
    return table
