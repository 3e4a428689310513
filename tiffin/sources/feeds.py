"""Schemas and reader for the landing directory, which holds one Parquet table per feed.

``fetched_at`` is the timestamp of the poll that ingested a row. Polls overlap, producing duplicates, and
some rows arrive months late.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from tiffin.session import configure

ORDER_ITEMS = (
    "array<struct<id: string, name: string, price: decimal(14,2), quantity: int>>"
)
ORDER_STATUSES = "array<struct<status: string, ts: timestamp_ntz>>"
MENU = "array<struct<id: string, name: string, price: decimal(19,5)>>"
ORDER_DOCUMENT = f"""
    object_id string, restaurant struct<id: string>, order_date timestamp_ntz, order_user struct<id: string>,
    order_items {ORDER_ITEMS}, bonus_payment decimal(14,2), statuses {ORDER_STATUSES}, final_status string,
    update_ts timestamp_ntz
"""

FEED_SCHEMAS = {
    "order_docs": f"{ORDER_DOCUMENT}, fetched_at timestamp_ntz",
    "restaurant_docs": f"""
        object_id string, restaurant_name string, menu {MENU}, update_ts timestamp_ntz,
        fetched_at timestamp_ntz
    """,
    "user_export": "doc string, fetched_at timestamp_ntz",
    "delivery_feed": """
        order_id string, order_ts string, delivery_id string, courier_id string, address string,
        delivery_ts string, rate string, order_sum string, tip_sum string, fetched_at timestamp_ntz
    """,
    "courier_feed": "courier_id string, courier_name string, fetched_at timestamp_ntz",
    "bonus_outbox": "id bigint, event_ts timestamp_ntz, event_type string, event_value string",
    "bonus_users": "id bigint, order_user_id string",
    "bonus_ranks": """
        id bigint, rank_name string, bonus_percent decimal(19,5), min_payment_threshold decimal(19,5)
    """,
    "etl_settings": "id bigint, workflow_key string, workflow_settings string",
    "delivery_corrections": """
        id bigint, order_id string, delivery_id string, field_name string, new_value string
    """,
}


class Feeds(Mapping[str, DataFrame]):
    """A lazy mapping of feed names to DataFrames read from ``<source_dir>/<name>.parquet``.

    Loaders accept any mapping of names to DataFrames, so a plain dict can supply data from other connectors.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self._spark = configure(spark)
        self._folder = source_dir

    def __getitem__(self, name: str) -> DataFrame:
        return self._spark.read.schema(FEED_SCHEMAS[name]).parquet(
            f"{self._folder}/{name}.parquet"
        )

    def __iter__(self) -> Iterator[str]:
        return iter(FEED_SCHEMAS)

    def __len__(self) -> int:
        return len(FEED_SCHEMAS)
