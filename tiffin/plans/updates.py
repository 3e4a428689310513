"""Tables that process every version of a document, unlike staging, which keeps only the first.

`merge_latest`, `merge_menus` and `insert_new_keys` each process one batch. The entry points run them on the
rows fetched before ``cut`` and then on the remaining rows, and report the result of the second run.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tiffin.functions.calendar import timestamp_ntz_literal
from tiffin.operators.constraints import (
    get_valid_rows,
    passes_all_rules,
    rejected,
    validate_rows,
)
from tiffin.operators.documents import parse_payload
from tiffin.operators.ids import assign_consecutive_ids, assign_surrogate_ids
from tiffin.operators.merge import insert_if_absent, last_per_key, union_by_name, upsert
from tiffin.operators.versions import append_versions
from tiffin.plans import model, staging, tables
from tiffin.plans.options import LoadOptions, OnConflict
from tiffin.sources.feeds import Feeds
from tiffin.storage import Layer, Table, TableSpec

DEFAULT_CUTOFF = datetime(2024, 1, 1)

MENU_HISTORY = TableSpec(
    "menu_history",
    """product_id string, active_from timestamp_ntz, active_to timestamp_ntz, restaurant_key string,
    product_name string, product_price decimal(14,2)""",
    key=tables.PRODUCTS.key,
    rules=tables.PRODUCTS.rules,
    bookkeeping="fetched_at timestamp_ntz, menu_position int",
)
ORDER_KEYS = TableSpec(
    "order_keys", "object_id string, id bigint, load_no int", key=("object_id",)
)

# Menu items with the same product and start time are deduplicated by these columns, keeping the lowest.
HISTORY_TIEBREAKERS = ("fetched_at", *model.PRODUCT_TIEBREAKERS)


def merge_latest(versions: DataFrame, table: Table, order: Sequence[str]) -> None:
    """Upsert the latest version per key, ranked by ``order``, whose first column is the version timestamp.

    Only a strictly newer version overwrites a row, so stale or replayed versions are ignored. Existing ids
    are preserved.
    """
    key = table.spec.key
    changes = upsert(
        table.read_for(versions.select(*key)),
        last_per_key(versions, key, order),
        key,
        newer=order[0],
    )
    table.upsert(assign_surrogate_ids(changes, key, after=table.progress.last_id))


def all_menu_items(documents: DataFrame) -> DataFrame:
    """Return the menu items from every version of the restaurant documents."""
    return model.menu_items(staging.RESTAURANTS.versions(documents), "fetched_at")


def merge_menus(documents: DataFrame, history: Table) -> None:
    """Add every menu item in the restaurant documents to the history table, including unchanged items."""
    validated = validate_rows(all_menu_items(documents), history.spec.rules)
    existing = history.read_for(validated.select("product_id"))
    changes = append_versions(
        existing, get_valid_rows(validated), "product_id", HISTORY_TIEBREAKERS
    )
    history.upsert(
        union_by_name([changes, history.not_quarantined(rejected(validated))])
    )


def insert_new_keys(rows: DataFrame, table: Table) -> None:
    """Insert distinct ``rows`` with new keys, assigning consecutive ids in key order after the max stored id."""
    new_rows = insert_if_absent(
        table.read_for(rows.select(*table.spec.key)), rows.distinct(), table.spec.key
    )
    table.append(
        assign_consecutive_ids(
            new_rows.orderBy(*table.spec.key), after=table.progress.last_id
        )
    )


def upsert_restaurants(
    spark: SparkSession, source_dir: str, cut: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Upsert the restaurant dimension, applying name changes while preserving ids."""
    documents = staging.RESTAURANTS.versions(
        Feeds(spark, source_dir)["restaurant_docs"]
    )
    versions = model.restaurant_rows(documents, "fetched_at").filter(
        passes_all_rules(tables.RESTAURANTS.rules)
    )
    merge_batch = partial(merge_latest, order=["active_from", "fetched_at"])
    before, after = _merge_in_two_batches(
        merge_batch, versions, Layer(spark).table(tables.RESTAURANTS), cut
    )
    current = after.select(
        "id", "restaurant_id", "restaurant_name", "active_from", "load_batch"
    )
    return _with_merge_outcome(current, before, "restaurant_name", "name_before")


def upsert_users_by_login(
    spark: SparkSession, source_dir: str, cut: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Merge all user versions into a dimension keyed by login, so a login can be reassigned to another user."""
    documents = staging.USERS.versions(Feeds(spark, source_dir)["user_export"])
    versions = model.user_rows(documents, "fetched_at").filter(
        passes_all_rules(tables.USERS.rules)
    )
    merge_batch = partial(merge_latest, order=["update_ts", "user_id", "user_name"])
    before, after = _merge_in_two_batches(
        merge_batch, versions, Layer(spark).table(tables.USERS), cut
    )
    current = after.select(
        "id", "user_login", "user_id", "user_name", "update_ts", "load_batch"
    )
    return _with_merge_outcome(current, before, "user_id", "user_id_before")


def upsert_orders(
    spark: SparkSession, source_dir: str, cut: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Stage orders in update mode, so that a later status overwrites the stored one."""

    def merge_batch(documents: DataFrame, table: Table) -> None:
        options = LoadOptions(on_conflict=OnConflict.UPDATE)
        staging.StagingRun(staging.ORDERS, table, options).take_all(documents)

    documents = Feeds(spark, source_dir)["order_docs"]
    table = Layer(spark).table(tables.STG_ORDERS)
    schema = "final_status string, bonus_payment decimal(14,2)"
    before, after = (
        parse_payload(rows, schema)
        for rows in _merge_in_two_batches(merge_batch, documents, table, cut)
    )
    current = after.select(
        "id", "object_id", "update_ts", "final_status", "bonus_payment", "load_batch"
    )
    return _with_merge_outcome(current, before, "final_status", "status_before")


def append_product_versions(
    spark: SparkSession, source_dir: str, cut: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Build the SCD Type 2 history of menu items, closing each version when the next one starts."""
    history = Layer(spark).table(MENU_HISTORY)
    _merge_in_two_batches(
        merge_menus, Feeds(spark, source_dir)["restaurant_docs"], history, cut
    )
    return history.published()


def assign_surrogate_keys(
    spark: SparkSession, source_dir: str, cut: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Assign orders consecutive ids across loads, starting at 1. Each order keeps the id from its first load."""
    key_table = Layer(spark).table(ORDER_KEYS)
    for load_no, batch in enumerate(
        _split_at_cutoff(Feeds(spark, source_dir)["order_docs"], cut), start=1
    ):
        insert_new_keys(
            batch.select("object_id", lit(load_no).alias("load_no")), key_table
        )
    return key_table.published()


def _split_at_cutoff(rows: DataFrame, cut: datetime) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("fetched_at") < timestamp_ntz_literal(cut)
    return rows.filter(is_before_cutoff), rows.filter(~is_before_cutoff)


def _merge_in_two_batches(
    merge_batch: Callable[[DataFrame, Table], None],
    rows: DataFrame,
    table: Table,
    cut: datetime,
) -> list[DataFrame]:
    """Merge ``rows`` in two batches split at ``cut``, and return a snapshot of the table after each."""
    snapshots = []
    for batch in _split_at_cutoff(rows, cut):
        merge_batch(batch, table)
        snapshots.append(table.read())
    return snapshots


def _with_merge_outcome(
    current: DataFrame, before: DataFrame, column: str, name: str
) -> DataFrame:
    """Add the value of ``column`` before the second run as ``name``, and each row's merge outcome."""
    previous = before.select(
        "id", col(column).alias(name), col("load_batch").alias("batch_before")
    )
    outcome = (
        when(col("batch_before").isNull(), "inserted")
        .when(col("load_batch") > col("batch_before"), "updated")
        .otherwise("kept")
    )
    return (
        current.join(previous, "id", "left")
        .withColumn("outcome", outcome)
        .drop("load_batch", "batch_before")
    )
