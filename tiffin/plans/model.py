"""Transformations from staged rows to warehouse rows, before foreign key lookups.

These are pure DataFrame transformations, shared by the persisted loads and the on-the-fly views.
Where a function takes ``extra_columns``, those input columns are passed through to the output.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tiffin.functions.calendar import (
    FIRST_YEAR,
    OPEN_END,
    timestamp_ntz_literal,
    truncate_to_second,
)
from tiffin.operators.constraints import passes_all_rules
from tiffin.operators.documents import (
    compute_once,
    parse_payload,
    explode_with_position,
)
from tiffin.operators.merge import last_per_key, union_by_name
from tiffin.plans import tables

# Among menu items with the same product and active_from, keep the one that sorts first on these columns.
PRODUCT_TIEBREAKERS = ("restaurant_key", "menu_position")


def restaurant_rows(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per restaurant document, with open-ended validity starting at ``update_ts``."""
    return documents.select(
        col("object_id").alias("restaurant_id"),
        "restaurant_name",
        col("update_ts").alias("active_from"),
        timestamp_ntz_literal(OPEN_END).alias("active_to"),
        *extra_columns,
    )


def menu_items(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each document's menu into one row per item, with prices rounded to cents."""
    return explode_with_position(documents, "menu", "menu_position", "item").select(
        col("object_id").alias("restaurant_key"),
        col("update_ts").alias("active_from"),
        "menu_position",
        col("item.id").alias("product_id"),
        col("item.name").alias("product_name"),
        F.round("item.price", 2).alias("product_price"),
        *extra_columns,
    )


def user_rows(envelopes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per user envelope, parsing the payload's top-level name and login as strings."""
    return parse_payload(envelopes, "name string, login string").select(
        col("object_id").alias("user_id"),
        col("name").alias("user_name"),
        col("login").alias("user_login"),
        "update_ts",
        *extra_columns,
    )


def get_latest_user_per_login(users: DataFrame) -> DataFrame:
    """Return the most recently updated valid user for each login."""
    valid_users = users.filter(passes_all_rules(tables.USERS.rules))
    return last_per_key(
        valid_users, tables.USERS.key, ["update_ts", "user_id", "user_name"]
    )


def get_latest_login_per_user(logins: DataFrame) -> DataFrame:
    """Return each user's latest login. In update mode, the old login's row remains after a login change."""
    return last_per_key(logins, ["user_id"], ["update_ts", "user_login"])


def order_rows(documents: DataFrame) -> DataFrame:
    """Select each order document's header fields, with the order time truncated to the second."""
    return documents.select(
        col("object_id").alias("order_key"),
        col("order_user.id").alias("user_key"),
        col("restaurant.id").alias("restaurant_key"),
        truncate_to_second(col("order_date")).alias("order_ts"),
        col("final_status").alias("order_status"),
    )


def delivery_rows(deliveries: DataFrame) -> DataFrame:
    """Map staged deliveries to warehouse columns, with the delivery time truncated to the second."""
    return deliveries.select(
        "order_id",
        "delivery_id",
        col("courier_id").alias("courier_key"),
        "address",
        truncate_to_second(col("delivery_ts")).alias("delivery_ts"),
        col("rate").cast("double"),
        "order_sum",
        "tip_sum",
        "fetched_at",
    )


def calendar_timestamps(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return every order and delivery timestamp, truncated to the second and tagged with its role."""

    def select_timestamps(
        df: DataFrame, role: int, key_column: str, ts_column: str
    ) -> DataFrame:
        truncated_ts = truncate_to_second(col(ts_column))
        return df.select(
            lit(role).alias("special_mark"),
            col(key_column).alias("order_key"),
            truncated_ts.alias("ts"),
        )

    return union_by_name(
        [
            select_timestamps(orders, tables.ORDER_ROLE, "object_id", "order_date"),
            select_timestamps(
                deliveries, tables.DELIVERY_ROLE, "order_id", "delivery_ts"
            ),
        ]
    )


def calendar_id(ts: Column, role: Column | int) -> Column:
    """Derive the calendar id from a timestamp and role, so facts need no join. Ids increase with time."""
    elapsed_seconds = (ts - timestamp_ntz_literal(datetime(FIRST_YEAR, 1, 1))).cast(
        "bigint"
    )
    return elapsed_seconds * 2 + role + 1


def sale_rows(payment_lines: DataFrame) -> DataFrame:
    """Rename payment line columns to match the sales fact table, ready for validation against its rules."""
    renamed = payment_lines.withColumnsRenamed(
        {"order_id": "order_key", "product_id": "product_key"}
    )
    rule_columns = ("order_key", "product_key", "order_date", *tables.SALE_MEASURES)
    return compute_once(
        renamed.drop("user_id", "product_name", "product_cost"),
        {name: col(name) for name in rule_columns},
    )
