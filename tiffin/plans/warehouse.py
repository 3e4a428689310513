"""The eight loads that transform staged rows into dimension and fact tables.

Each load reads only unprocessed staging batches. Rows that violate a constraint are quarantined. Rows with
a missing parent are stored once as pending, and retried when that parent arrives.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    lit,
    monotonically_increasing_id,
    nullif,
    struct,
    when,
)

from tiffin.functions.calendar import (
    INITIAL_CURSOR,
    calendar_parts,
    timestamp_ntz_literal,
)
from tiffin.operators.constraints import (
    OnViolation,
    get_valid_rows,
    violated_rule_names,
    enforce_constraints,
    rejected,
    validate_rows,
    with_rejection_reason,
)
from tiffin.operators.cursors import high_water_mark
from tiffin.operators.ids import (
    assign_consecutive_ids,
    assign_row_ids,
    assign_surrogate_ids,
)
from tiffin.operators.joins import lookup_join, with_parent_id
from tiffin.operators.merge import (
    insert_if_absent,
    with_existing_ids,
    last_per_key,
    union_by_name,
    upsert,
)
from tiffin.operators.versions import append_versions, join_versions
from tiffin.plans import model, tables
from tiffin.plans.options import DEFAULT_OPTIONS, LoadOptions, OnConflict
from tiffin.session import columnar_copy, materialize, run_concurrently
from tiffin.sources.document_export import parse_documents
from tiffin.sources.feeds import MENU
from tiffin.sources.outbox import parse_transactions
from tiffin.storage import Increment, Layer, TableSpec

_ORDER_HEADER = """
    restaurant struct<id: string>, order_user struct<id: string>, order_date timestamp_ntz,
    final_status string
"""

# Pending sales lines keep their ids, so the last issued id can exceed the highest stored id.
_LAST_ISSUED_ID = "last_issued_id"


class WarehouseLoad(ABC):
    """A single load run that populates ``spec`` from the ``staged`` tables, with foreign keys to ``parents``."""

    spec: TableSpec
    staged: tuple[TableSpec, ...]
    parents: tuple[TableSpec, ...] = ()

    def __init__(
        self, staging: Layer, warehouse: Layer, options: LoadOptions = DEFAULT_OPTIONS
    ):
        self.options = options
        self.table = warehouse.table(self.spec)
        inputs = [*map(staging.table, self.staged), *map(warehouse.table, self.parents)]
        self.inputs = Increment(self.table, *inputs)

    def check(self) -> None:
        """Raise if the load would have to quarantine a row."""
        if self.inputs.has_news(*self.staged):
            enforce_constraints(
                self.table.not_quarantined(rejected(self.screened())),
                OnViolation.FAIL,
                self.spec.name,
            )

    def run(self) -> None:
        """Load newly staged rows, and retry pending rows if a parent has changed."""
        self.table.layer.create(self.spec)
        if self.inputs.has_news(*self.staged) or (
            self.table.has_pending and self.inputs.has_news()
        ):
            self.store(self.screened())

    @abstractmethod
    def screened(self) -> DataFrame:
        """Return the input rows mapped to the table's schema and validated against its rules."""

    @abstractmethod
    def store(self, validated: DataFrame) -> None:
        """Resolve foreign keys, assign ids and write the batch."""

    def _retried(
        self,
        foreign_keys: Mapping[str, tuple[str, TableSpec, str]],
        superseded: DataFrame | None = None,
    ) -> DataFrame | None:
        """Return the pending rows whose missing parent has just arrived, or whose key is in ``superseded``.

        ``foreign_keys`` maps each foreign key that can be unresolved to (join key, parent table, parent key).
        Return None if the table has no pending rows.
        """
        if not self.table.has_pending:
            return None
        retry_triggers = [
            (
                self.inputs.new_rows(parent).select(col(parent_key).alias(key)),
                col("waiting_for").contains(name),
            )
            for name, (key, parent, parent_key) in foreign_keys.items()
            if self.inputs.has_news(parent)
        ]
        if superseded is not None:
            retry_triggers.append((superseded, lit(True)))
        rows = self.table.pending().withColumn("due", lit(False))
        for keys, condition in retry_triggers:
            rows = lookup_join(
                rows,
                keys.distinct().withColumn("came", lit(True)),
                keys.columns,
                "left",
            )
            rows = rows.withColumn("due", col("due") | (col("came") & condition)).drop(
                "came"
            )
        return materialize(rows.filter("due")) if retry_triggers else rows.limit(0)

    def _calendar_id(self, timestamp_column: str, role: int) -> Column:
        """Return a timestamp's calendar id. The calendar must already have loaded the same staging batches."""
        staging_tables = [self.inputs[spec] for spec in self.staged]
        if Increment(self.inputs[tables.CALENDAR], *staging_tables).has_news():
            raise RuntimeError(
                f"{tables.CALENDAR.name} must be loaded before {self.spec.name}."
            )
        return model.calendar_id(col(timestamp_column), role)

    def _with_ids(self, rows: DataFrame) -> DataFrame:
        return assign_surrogate_ids(
            rows, self.spec.key, after=self.table.progress.last_id
        )


def _union_retried_rows(rows: DataFrame, retried: DataFrame | None) -> DataFrame:
    """Union ``rows`` with the retried rows, dropping any previously resolved parent ids."""
    if retried is None:
        return rows
    return union_by_name(
        [
            retried.select(*[name for name in rows.columns if name in retried.columns]),
            rows,
        ]
    )


def _mark_unresolved_as_pending(rows: DataFrame, *foreign_keys: str) -> DataFrame:
    """Mark rows with any unresolved foreign key as pending."""
    unresolved = concat_ws(
        ",", *[when(col(name).isNull(), name) for name in foreign_keys]
    )
    return rows.withColumn("waiting_for", nullif(unresolved, lit("")))


class RestaurantsLoad(WarehouseLoad):
    """Upserts restaurants. A newer document updates the name and ``active_from`` but preserves the id."""

    spec = tables.RESTAURANTS
    staged = (tables.STG_RESTAURANTS,)

    def screened(self) -> DataFrame:
        documents = parse_documents(
            self.inputs.new_rows(tables.STG_RESTAURANTS), "restaurant_name string"
        )
        return validate_rows(model.restaurant_rows(documents), self.spec.rules)

    def store(self, validated: DataFrame) -> None:
        changes = upsert(
            self.table.read(),
            get_valid_rows(validated),
            self.spec.key,
            newer="active_from",
        )
        self.table.upsert(
            union_by_name([self._with_ids(changes), rejected(validated)]),
            self.inputs.cursors,
        )


class CalendarLoad(WarehouseLoad):
    """Inserts one row per role and second, so that joining to the calendar never duplicates fact rows."""

    spec = tables.CALENDAR
    staged = (tables.STG_ORDERS, tables.STG_DELIVERIES)

    def screened(self) -> DataFrame:
        return validate_rows(
            model.calendar_timestamps(*map(self.inputs.new_rows, self.staged)),
            self.spec.rules,
        )

    def store(self, validated: DataFrame) -> None:
        # Valid timestamps are deduplicated. Rejected rows stay distinct because their record includes the order key.
        new_timestamps = insert_if_absent(
            self.table.read(), validated.drop("order_key").distinct(), self.spec.key
        )
        valid_ts = when(col("reason").isNull(), col("ts"))
        row_id = model.calendar_id(valid_ts, col("special_mark"))
        rows = new_timestamps.withColumns({"id": row_id, **calendar_parts(valid_ts)})

        cursors = dict(self.inputs.cursors)
        for name, role in (
            ("order_ts", tables.ORDER_ROLE),
            ("delivery_ts", tables.DELIVERY_ROLE),
        ):
            saved_cursor = timestamp_ntz_literal(
                self.table.progress.cursors.get(name, INITIAL_CURSOR)
            )
            cursors[name] = greatest(
                F.max(when(col("special_mark") == role, valid_ts)), saved_cursor
            )
        self.table.append(rows, cursors)


class UsersLoad(WarehouseLoad):
    """Upserts users by login. Reads all staged users, since a new user may take over an existing login."""

    spec = tables.USERS
    staged = (tables.STG_USERS,)

    def screened(self) -> DataFrame:
        users = model.user_rows(self.inputs[tables.STG_USERS].read())
        login_owners = model.get_latest_user_per_login(users).select(
            "user_id", lit(True).alias("holds_login")
        )
        conflict_reason = when(col("holds_login").isNull(), "login_clash")
        reason = coalesce(violated_rule_names(self.spec.rules), conflict_reason)
        flagged_users = users.join(login_owners, "user_id", "left")
        return with_rejection_reason(
            flagged_users, reason, struct(*users.columns)
        ).drop("holds_login")

    def store(self, validated: DataFrame) -> None:
        changes = upsert(self.table.read(), get_valid_rows(validated), self.spec.key)
        new_rejects = self.table.not_quarantined(rejected(validated))
        self.table.upsert(
            union_by_name([self._with_ids(changes), new_rejects]), self.inputs.cursors
        )


class CouriersLoad(WarehouseLoad):
    """Inserts new couriers. Existing names are never updated."""

    spec = tables.COURIERS
    staged = (tables.STG_COURIERS,)

    def screened(self) -> DataFrame:
        return validate_rows(
            self.inputs[tables.STG_COURIERS].read().drop("id"), self.spec.rules
        )

    def store(self, validated: DataFrame) -> None:
        new_couriers = insert_if_absent(self.table.read(), validated, self.spec.key)
        self.table.append(self._with_ids(new_couriers), self.inputs.cursors)


class ProductsLoad(WarehouseLoad):
    """Appends each staged menu item as a product version and closes the previous version (SCD Type 2)."""

    spec = tables.PRODUCTS
    staged = (tables.STG_RESTAURANTS,)
    parents = (tables.RESTAURANTS,)

    def screened(self) -> DataFrame:
        documents = parse_documents(
            self.inputs.new_rows(tables.STG_RESTAURANTS), f"menu {MENU}"
        )
        return validate_rows(model.menu_items(documents), self.spec.rules)

    def store(self, validated: DataFrame) -> None:
        restaurants = self.inputs[tables.RESTAURANTS].read_as_parent()
        retried = self._retried(
            {"restaurant_id": ("restaurant_key", tables.RESTAURANTS, "restaurant_id")}
        )
        items = _union_retried_rows(validated, retried)
        items = with_parent_id(
            items, "restaurant_key", restaurants, "restaurant_id", "restaurant_id"
        )
        items = materialize(_mark_unresolved_as_pending(items, "restaurant_id"))

        is_ready = col("reason").isNull() & col("waiting_for").isNull()
        existing = self.table.read_for(items.select("product_id"))
        changes = append_versions(
            existing, items.filter(is_ready), "product_id", model.PRODUCT_TIEBREAKERS
        )
        versions = self._with_ids(with_existing_ids(existing, changes, self.spec.key))
        self.table.upsert(
            union_by_name([versions, items.filter(~is_ready)]),
            self.inputs.cursors,
            retried,
        )


class OrdersLoad(WarehouseLoad):
    """Inserts each order once or, in update mode, upserts its newly staged versions."""

    spec = tables.ORDERS
    staged = (tables.STG_ORDERS,)
    parents = (tables.USERS, tables.RESTAURANTS, tables.CALENDAR)

    def screened(self) -> DataFrame:
        documents = parse_documents(
            self.inputs.new_rows(tables.STG_ORDERS).drop("order_date"), _ORDER_HEADER
        )
        return validate_rows(model.order_rows(documents), self.spec.rules)

    def store(self, validated: DataFrame) -> None:
        key = self.spec.key
        is_update_mode = self.options.on_conflict is OnConflict.UPDATE
        foreign_keys = {
            "user_id": ("user_key", tables.USERS, "user_id"),
            "restaurant_id": ("restaurant_key", tables.RESTAURANTS, "restaurant_id"),
        }
        staged_keys = self.inputs.new_rows(tables.STG_ORDERS).selectExpr(
            "object_id AS order_key"
        )
        retried = self._retried(foreign_keys, superseded=staged_keys)
        orders = _union_retried_rows(
            validated.withColumn("just_staged", lit(True)), retried
        )
        if retried is not None:
            # A version staged in update mode supersedes the pending version.
            orders = last_per_key(orders, key, ["just_staged"])

        existing = self.table.read_for(_union_retried_rows(staged_keys, retried))
        if is_update_mode:
            previous_user = struct("user_key", "user_id").alias("before")
            orders = orders.join(
                existing.select(*key, "id", previous_user), list(key), "left"
            )
        else:
            orders = insert_if_absent(existing, orders, key)

        users = model.get_latest_login_per_user(self.inputs[tables.USERS].read())
        restaurants = self.inputs[tables.RESTAURANTS].read_as_parent()
        orders = with_parent_id(orders, "user_key", users, "user_id", "user_id")
        orders = with_parent_id(
            orders, "restaurant_key", restaurants, "restaurant_id", "restaurant_id"
        )
        if is_update_mode:
            # Fall back to the stored user id if the user's login was reassigned, so a cancellation still applies.
            is_same_user = col("user_key") == col("before.user_key")
            orders = orders.withColumn(
                "user_id",
                coalesce("user_id", when(is_same_user, col("before.user_id"))),
            )
        orders = orders.withColumn(
            "timestamp_id", self._calendar_id("order_ts", tables.ORDER_ROLE)
        )
        write = self.table.upsert if is_update_mode else self.table.append
        write(
            self._with_ids(_mark_unresolved_as_pending(orders, *foreign_keys)),
            self.inputs.cursors,
            retried,
        )


class DeliveriesLoad(WarehouseLoad):
    """Appends deliveries with their courier and calendar ids. The referenced order does not have to exist."""

    spec = tables.DELIVERIES
    staged = (tables.STG_DELIVERIES,)
    parents = (tables.COURIERS, tables.CALENDAR)

    def screened(self) -> DataFrame:
        return validate_rows(
            model.delivery_rows(self.inputs.new_rows(tables.STG_DELIVERIES)),
            self.spec.rules,
        )

    def store(self, validated: DataFrame) -> None:
        couriers = self.inputs[tables.COURIERS].read_as_parent()
        retried = self._retried(
            {"courier_id": ("courier_key", tables.COURIERS, "courier_id")}
        )
        rows = _union_retried_rows(validated, retried)
        rows = with_parent_id(rows, "courier_key", couriers, "courier_id", "courier_id")
        rows = rows.withColumn(
            "delivery_ts_id", self._calendar_id("delivery_ts", tables.DELIVERY_ROLE)
        )
        rows = _mark_unresolved_as_pending(rows, "courier_id")
        self.table.append(
            assign_row_ids(rows, after=self.table.progress.last_id),
            self.inputs.cursors,
            retried,
        )


class SalesLoad(WarehouseLoad):
    """Appends bonus transaction line items with their order and the product version as of the order date."""

    spec = tables.SALES
    staged = (tables.STG_EVENTS,)
    parents = (tables.ORDERS, tables.PRODUCTS)

    def screened(self) -> DataFrame:
        lines = model.sale_rows(
            parse_transactions(self.inputs.new_rows(tables.STG_EVENTS))
        )
        return with_rejection_reason(
            lines, coalesce("fault", violated_rule_names(self.spec.rules))
        ).drop("fault", "body")

    def store(self, validated: DataFrame) -> None:
        # Parse event bodies once, in the scan stage, which preserves the order of each event's line items.
        with columnar_copy(
            validated.withColumn("place", monotonically_increasing_id())
        ) as parsed:
            self._store_lines(parsed)

    def _store_lines(self, parsed: DataFrame) -> None:
        retried = self._retried(
            {
                "order_id": ("order_key", tables.ORDERS, "order_key"),
                "product_id": ("product_key", tables.PRODUCTS, "product_id"),
            }
        )
        last_issued_id = self._last_issued_id()
        lines_with_ids = assign_consecutive_ids(
            parsed, after=last_issued_id, by=("event_id", "place")
        )
        lines = _union_retried_rows(lines_with_ids.drop("place"), retried)
        products = self.inputs[tables.PRODUCTS].read_for(
            lines.selectExpr("product_key AS product_id")
        )
        orders = self.inputs[tables.ORDERS].read_for(lines.select("order_key"))

        versions = products.selectExpr(
            "product_id AS product_key", "active_from", "id AS product_id"
        )
        # Join orders first, while each order's lines are still contiguous and compress well in the shuffle.
        lines = with_parent_id(lines, "order_key", orders, "order_key", "order_id")
        lines = join_versions(lines, versions, "product_key", "order_date")
        lines = lines.withColumnRenamed("active_from", "product_active_from")
        cursors = {
            **self.inputs.cursors,
            _LAST_ISSUED_ID: greatest(F.max("id"), lit(last_issued_id)),
        }
        self.table.append(
            _mark_unresolved_as_pending(lines, "order_id", "product_id"),
            cursors,
            retried,
        )

    def _last_issued_id(self) -> int:
        progress = self.table.progress
        if _LAST_ISSUED_ID in progress.cursors or not self.table.has_pending:
            return progress.cursors.get(_LAST_ISSUED_ID, progress.last_id)
        return max(progress.last_id, high_water_mark(self.table.pending(), "id", 0))


# Listed in dependency order, parents first.
LOADS = {
    load.spec: load
    for load in (
        RestaurantsLoad,
        CalendarLoad,
        UsersLoad,
        CouriersLoad,
        DeliveriesLoad,
        ProductsLoad,
        OrdersLoad,
        SalesLoad,
    )
}


def load_warehouse(
    staging: Layer,
    warehouse: Layer,
    targets: Collection[TableSpec] = tuple(LOADS),
    options: LoadOptions = DEFAULT_OPTIONS,
) -> None:
    """Incrementally load ``targets`` and their upstream tables from staging.

    Each load starts as soon as its parents finish, and reads the same staging snapshot as they did. In fail
    mode all loads are validated before any of them writes.
    """
    staging = staging.frozen()
    specs_to_load = [spec for spec in LOADS if spec in _with_ancestors(targets)]
    if options.on_violation is OnViolation.FAIL:
        for spec in specs_to_load:
            LOADS[spec](staging, warehouse, options).check()

    def run_load(spec: TableSpec) -> None:
        LOADS[spec](staging, warehouse, options).run()

    dependencies = {
        spec.name: [parent.name for parent in LOADS[spec].parents]
        for spec in specs_to_load
    }
    run_concurrently(
        warehouse.spark,
        {spec.name: partial(run_load, spec) for spec in specs_to_load},
        needs=dependencies,
    )


def _with_ancestors(specs: Collection[TableSpec]) -> set[TableSpec]:
    return set(specs).union(*(_with_ancestors(LOADS[spec].parents) for spec in specs))
