"""Reporting views over staging and warehouse rows, joined on their natural keys.

`Views` derives the rows from the feeds within the report's query plan, applying the same rules as the loads
without writing tables or assigning ids. `StoredViews` reads them from a loaded warehouse, which is cheaper
when many reports run after one load. Both return the same rows.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tiffin.functions.calendar import INITIAL_CURSOR, in_calendar_range, minutes_between
from tiffin.operators.constraints import passes_all_rules
from tiffin.operators.joins import lookup_join
from tiffin.operators.merge import first_per_key, last_per_key
from tiffin.operators.versions import filter_covered_by_versions, join_versions
from tiffin.plans import marts, model, staging, tables
from tiffin.plans.staging import StagingLoad
from tiffin.plans.tables import Layers, open_layers
from tiffin.session import materialize, run_concurrently, repartition_small_scan
from tiffin.sources import outbox
from tiffin.sources.feeds import Feeds

MAX_DELIVERY_DURATION = timedelta(hours=24)

_WAREHOUSE_INPUT_COLUMNS = {
    staging.ORDERS: (
        "object_id",
        "restaurant",
        "order_user",
        "order_date",
        "final_status",
    ),
    staging.RESTAURANTS: ("object_id", "update_ts", "restaurant_name", "menu"),
    staging.USERS: ("object_id", "update_ts", "object_value"),
}


class Views:
    """Views of the rows that an initial load of ``feeds`` would store."""

    def __init__(self, feeds: Mapping[str, DataFrame]):
        self.feeds = feeds
        self._kept: dict[StagingLoad, DataFrame] = {}
        self._kept_lines: DataFrame | None = None

    def keep_documents(self) -> None:
        """Materialize the staged documents so that a report can reuse them across several views.

        After this call they contain only the columns that the warehouse reads.
        """

        def materialize_staged(load: StagingLoad) -> None:
            self._kept[load] = materialize(documents[load])

        documents = {
            load: self.staged(load).select(*columns)
            for load, columns in _WAREHOUSE_INPUT_COLUMNS.items()
        }
        run_concurrently(
            documents[staging.ORDERS].sparkSession,
            {load.feed: partial(materialize_staged, load) for load in documents},
        )

    def keep_payment_lines(self) -> None:
        """Materialize `payment_lines` so that a report can reuse them across several views."""
        self._kept_lines = materialize(self.payment_lines())

    def staged(self, load: StagingLoad) -> DataFrame:
        """Return the rows of a staging table, with any payload parsed into typed columns."""
        return self._kept[load] if load in self._kept else self._staged(load)

    def staged_deliveries(self) -> DataFrame:
        """Return the first valid delivery record for each order."""
        return self.staged(staging.DELIVERIES)

    def timed_deliveries(self) -> DataFrame:
        """Return the staged deliveries with a plausible duration, added as ``minutes``."""
        start = col("order_ts")
        end = col("delivery_ts")
        has_valid_duration = (end > start) & (end - start <= lit(MAX_DELIVERY_DURATION))
        return (
            self.staged_deliveries()
            .filter(has_valid_duration)
            .withColumn("minutes", minutes_between(start, end))
        )

    def latest_orders(self) -> DataFrame:
        """Return the latest version of each order from the feed, since staging keeps only the first."""
        return last_per_key(
            self.feeds["order_docs"], ["object_id"], ["update_ts", "fetched_at"]
        )

    def customer_orders(self) -> DataFrame:
        """Return the latest orders that are closed, dated within the calendar range and have a ``user_key``."""
        is_closed_in_range = (col("final_status") == tables.CLOSED) & in_calendar_range(
            col("order_date")
        )
        orders = (
            self.latest_orders()
            .filter(is_closed_in_range)
            .withColumn("user_key", col("order_user.id"))
        )
        return orders.filter("user_key IS NOT NULL")

    def payment_lines(self) -> DataFrame:
        """Return the line items of all staged bonus transactions."""
        if self._kept_lines is not None:
            return self._kept_lines
        return outbox.payment_lines(
            repartition_small_scan(self.staged(staging.EVENTS), "id")
        )

    def restaurants(self) -> DataFrame:
        """Return the restaurant dimension."""
        return model.restaurant_rows(self.staged(staging.RESTAURANTS)).filter(
            passes_all_rules(tables.RESTAURANTS.rules)
        )

    def users(self) -> DataFrame:
        """Return the user dimension."""
        return model.get_latest_user_per_login(
            model.user_rows(self.staged(staging.USERS))
        )

    def couriers(self) -> DataFrame:
        """Return the courier dimension."""
        return self.staged(staging.COURIERS)

    def products(self) -> DataFrame:
        """Return the product versions with start times only, since each ends when the next begins."""
        valid_restaurants = self.staged(staging.RESTAURANTS).filter(
            passes_all_rules(tables.RESTAURANTS.rules)
        )
        items = model.menu_items(valid_restaurants).filter(
            passes_all_rules(tables.PRODUCTS.rules)
        )
        return first_per_key(items, tables.PRODUCTS.key, model.PRODUCT_TIEBREAKERS)

    def orders(self) -> DataFrame:
        """Return the order dimension."""
        orders = model.order_rows(self.staged(staging.ORDERS)).filter(
            passes_all_rules(tables.ORDERS.rules)
        )
        users = self.users().select(col("user_id").alias("user_key"))
        restaurants = self.restaurants().select(
            col("restaurant_id").alias("restaurant_key")
        )
        return lookup_join(
            lookup_join(orders, users, ["user_key"]), restaurants, ["restaurant_key"]
        )

    def deliveries(self) -> DataFrame:
        """Return the delivery facts."""
        rows = model.delivery_rows(self.staged_deliveries()).filter(
            passes_all_rules(tables.DELIVERIES.rules)
        )
        return lookup_join(
            rows,
            self.couriers().select(col("courier_id").alias("courier_key")),
            ["courier_key"],
        )

    def sales(self) -> DataFrame:
        """Return the sales facts, enriched with the order's user, restaurant, timestamp and status."""
        lines = filter_covered_by_versions(
            self._sound_lines(), self._product_names(), "product_key", "order_date"
        )
        return self._with_orders(lines)

    def named_sales(self) -> DataFrame:
        """Return `sales` with the ``product_name`` in effect at the time of sale."""
        lines = join_versions(
            self._sound_lines(), self._product_names(), "product_key", "order_date"
        )
        return self._with_orders(lines.filter("active_from IS NOT NULL"))

    def closed_sales(self) -> DataFrame:
        """Return the `sales` of closed orders, which are the ones that restaurants are paid for."""
        return self.sales().filter(col("order_status") == tables.CLOSED)

    def settled_until(self, as_of: datetime) -> datetime:
        """Return the start of the period covered by a restaurant settlement at ``as_of``."""
        return INITIAL_CURSOR

    def _staged(self, load: StagingLoad) -> DataFrame:
        return load.first_rows(load.versions(self.feeds[load.feed]))

    def _sound_lines(self) -> DataFrame:
        return model.sale_rows(self.payment_lines()).filter(
            passes_all_rules(tables.SALES.rules)
        )

    def _product_names(self) -> DataFrame:
        return self.products().select(
            col("product_id").alias("product_key"), "active_from", "product_name"
        )

    def _with_orders(self, lines: DataFrame) -> DataFrame:
        orders = self.orders().select(
            "order_key", "user_key", "restaurant_key", "order_ts", "order_status"
        )
        return lookup_join(lines, orders, ["order_key"])


class StoredViews(Views):
    """Views of the tables stored in ``layers``. Only `latest_orders` still reads from the feeds."""

    def __init__(self, feeds: Mapping[str, DataFrame], layers: Layers):
        super().__init__(feeds)
        self._staging, self._warehouse, self._marts = layers

    def _staged(self, load: StagingLoad) -> DataFrame:
        return load.opened(self._staging.table(load.table).read())

    def restaurants(self) -> DataFrame:
        return self._warehouse.table(tables.RESTAURANTS).read()

    def users(self) -> DataFrame:
        return model.get_latest_login_per_user(
            self._warehouse.table(tables.USERS).read()
        )

    def couriers(self) -> DataFrame:
        return self._warehouse.table(tables.COURIERS).read()

    def products(self) -> DataFrame:
        return self._warehouse.table(tables.PRODUCTS).read()

    def orders(self) -> DataFrame:
        return self._warehouse.table(tables.ORDERS).read()

    def deliveries(self) -> DataFrame:
        return self._warehouse.table(tables.DELIVERIES).read()

    def sales(self) -> DataFrame:
        return self._with_orders(self._warehouse.table(tables.SALES).read())

    def named_sales(self) -> DataFrame:
        lines = self.sales().withColumnRenamed("product_active_from", "active_from")
        return lookup_join(lines, self._product_names(), ["product_key", "active_from"])

    def settled_until(self, as_of: datetime) -> datetime:
        return marts.settled_until(self._marts, as_of)


def open_views(spark: SparkSession, source_dir: str, root: str | None = None) -> Views:
    """Return views of the warehouse at ``root`` if given, otherwise of the feeds in ``source_dir``."""
    feeds = Feeds(spark, source_dir)
    return StoredViews(feeds, open_layers(spark, root)) if root else Views(feeds)
