"""Table schemas, keys and constraints for the staging, warehouse and mart layers."""

from typing import NamedTuple

from pyspark.sql import SparkSession

from tiffin.functions.calendar import FIRST_YEAR, LAST_YEAR
from tiffin.functions.money import MAX_AMOUNT
from tiffin.operators.constraints import Rule, not_negative, required
from tiffin.session import new_workspace
from tiffin.storage import Layer, TableSpec

# Upper limits on name lengths and menu prices.
MAX_RANK_NAME_LENGTH = 2048
MAX_PAYEE_NAME_LENGTH = 255
MAX_PRICE = "999000000.99"

# The roles of a calendar row, stored in special_mark.
ORDER_ROLE, DELIVERY_ROLE = 0, 1

# Terminal order statuses. Only closed orders count towards payouts.
CLOSED, CANCELLED = "CLOSED", "CANCELLED"


class Layers(NamedTuple):
    """The storage layers of one deployment."""

    staging: Layer
    warehouse: Layer
    marts: Layer


def open_layers(spark: SparkSession, root: str | None = None) -> Layers:
    """Open the layers under ``root``, defaulting to a new workspace in the cluster's shared directory."""
    root = root or new_workspace(spark)
    return Layers(*(Layer(spark, f"{root}/{name}") for name in Layers._fields))


def year_in_calendar(column: str) -> Rule:
    """Return a rule that requires ``column`` to fall within the calendar dimension's year range."""
    return Rule(
        "year_out_of_range", f"year({column}) BETWEEN {FIRST_YEAR} AND {LAST_YEAR}"
    )


def _envelope_table_spec(name: str, bookkeeping: str = "") -> TableSpec:
    return TableSpec(
        name,
        "id bigint, object_id string, update_ts timestamp_ntz, object_value string",
        key=("object_id",),
        rules=required("object_id", "update_ts"),
        bookkeeping=bookkeeping,
    )


def _payout_rules(
    payee_name_column: str, amount_columns: tuple[str, ...]
) -> tuple[Rule, ...]:
    def build_amounts_predicate(template: str) -> str:
        return " AND ".join(template.format(column) for column in amount_columns)

    return (
        Rule(
            "name_too_long", f"length({payee_name_column}) <= {MAX_PAYEE_NAME_LENGTH}"
        ),
        Rule("null_amount", build_amounts_predicate("{} IS NOT NULL")),
        Rule("negative_amount", build_amounts_predicate("{} >= 0")),
        Rule("oversized_amount", build_amounts_predicate(f"abs({{}}) <= {MAX_AMOUNT}")),
    )


# Staging

PERCENT_NOT_NEGATIVE = Rule("negative_bonus_percent", "bonus_percent >= 0")
TYPED_DELIVERY = """
    order_id string, order_ts timestamp_ntz, delivery_id string, courier_id string, address string,
    delivery_ts timestamp_ntz, rate int, order_sum decimal(14,6), tip_sum decimal(14,6)
"""

STG_RANKS = TableSpec(
    "stg_bonus_ranks",
    "id bigint, rank_name string, bonus_percent decimal(19,5), min_payment_threshold decimal(19,5)",
    key=("id",),
    rules=(
        *required("rank_name", "bonus_percent", "min_payment_threshold"),
        Rule("name_too_long", f"length(rank_name) <= {MAX_RANK_NAME_LENGTH}"),
        PERCENT_NOT_NEGATIVE,
    ),
)
STG_MEMBERS = TableSpec(
    "stg_bonus_users",
    "id bigint, source_id bigint, order_user_id string",
    key=("source_id",),
    rules=required("order_user_id"),
)
STG_EVENTS = TableSpec(
    "stg_bonus_events",
    "id bigint, event_ts timestamp_ntz, event_type string, event_value string",
    key=("id",),
    rules=required("event_ts", "event_type", "event_value"),
)
# Payloads flagged as_exported use the source system's field names and wrappers rather than the feed's.
# order_date is denormalised so that the calendar load does not have to parse every payload.
STG_ORDERS = _envelope_table_spec(
    "stg_orders", bookkeeping="order_date timestamp_ntz, as_exported boolean"
)
STG_RESTAURANTS = _envelope_table_spec(
    "stg_restaurants", bookkeeping="as_exported boolean"
)
STG_USERS = _envelope_table_spec("stg_users")
STG_COURIERS = TableSpec(
    "stg_couriers",
    "id bigint, courier_id string, courier_name string",
    key=("courier_id",),
    rules=required("courier_id", "courier_name"),
    bookkeeping="fetched_at timestamp_ntz",
)
STG_DELIVERIES = TableSpec(
    "stg_deliveries",
    f"id bigint, {TYPED_DELIVERY}",
    key=("order_id",),
    # Each rule is named after its column. Amounts may be null in the raw row, but must parse if present.
    rules=(
        Rule("address", "address IS NOT NULL"),
        Rule("courier_id", "courier_id IS NOT NULL"),
        Rule("delivery_id", "delivery_id IS NOT NULL"),
        Rule("delivery_ts", "delivery_ts IS NOT NULL"),
        Rule("order_id", "order_id IS NOT NULL"),
        Rule("order_sum", "order_sum IS NOT NULL OR raw.order_sum IS NULL"),
        Rule("order_ts", "order_ts IS NOT NULL"),
        Rule("rate", "rate IS NOT NULL"),
        Rule("tip_sum", "tip_sum IS NOT NULL OR raw.tip_sum IS NULL"),
    ),
    bookkeeping="fetched_at timestamp_ntz",
)
INHERITED_CURSORS = TableSpec(
    "inherited_cursors",
    "job string, cursor_before timestamp_ntz, rows_new bigint, cursor_after timestamp_ntz",
    key=("job",),
)

# Dimensions and facts

PRICE_IN_RANGE = Rule("price_out_of_range", f"product_price BETWEEN 0 AND {MAX_PRICE}")
SALE_MEASURES = ("quantity", "price", "total_sum", "bonus_payment", "bonus_grant")

RESTAURANTS = TableSpec(
    "dim_restaurants",
    """id bigint, restaurant_id string, restaurant_name string, active_from timestamp_ntz,
    active_to timestamp_ntz""",
    key=("restaurant_id",),
    rules=required("restaurant_name"),
)
CALENDAR = TableSpec(
    "dim_timestamps",
    """id bigint, special_mark int, ts timestamp_ntz, year smallint, month smallint, day smallint,
    time string, date date""",
    key=("special_mark", "ts"),
    rules=(*required("ts"), year_in_calendar("ts")),
)
USERS = TableSpec(
    "dim_users",
    "id bigint, user_id string, user_name string, user_login string",
    key=("user_login",),
    rules=required("user_name", "user_login"),
    bookkeeping="update_ts timestamp_ntz",
)
COURIERS = TableSpec(
    "dim_couriers",
    "id bigint, courier_id string, courier_name string",
    key=("courier_id",),
    rules=required("courier_id", "courier_name"),
    bookkeeping="fetched_at timestamp_ntz",
)
PRODUCTS = TableSpec(
    "dim_products",
    """id bigint, restaurant_id bigint, restaurant_key string, product_id string, product_name string,
    product_price decimal(14,2), active_from timestamp_ntz, active_to timestamp_ntz""",
    key=("product_id", "active_from"),
    rules=(*required("product_id", "product_name", "product_price"), PRICE_IN_RANGE),
    bookkeeping="menu_position int",
)
ORDERS = TableSpec(
    "dim_orders",
    """id bigint, order_key string, user_id bigint, restaurant_id bigint, timestamp_id bigint,
    user_key string, restaurant_key string, order_ts timestamp_ntz, order_status string""",
    key=("order_key",),
    rules=(*required("order_status", "order_ts"), year_in_calendar("order_ts")),
)
DELIVERIES = TableSpec(
    "fact_deliveries",
    """id bigint, order_id string, delivery_id string, courier_id bigint, delivery_ts_id bigint,
    courier_key string, address string, delivery_ts timestamp_ntz, rate double, order_sum decimal(14,6),
    tip_sum decimal(14,6)""",
    key=("order_id",),
    rules=(year_in_calendar("delivery_ts"),),
    bookkeeping="fetched_at timestamp_ntz",
)
SALES = TableSpec(
    "fact_product_sales",
    """id bigint, event_id bigint, line_no int, order_id bigint, product_id bigint, order_key string,
    product_key string, product_active_from timestamp_ntz, quantity int, price decimal(14,2),
    total_sum decimal(14,2), bonus_payment decimal(14,2), bonus_grant decimal(14,2)""",
    key=("event_id", "line_no"),
    rules=(*required("order_date", *SALE_MEASURES), *not_negative(*SALE_MEASURES)),
    bookkeeping="event_ts timestamp_ntz, order_date timestamp_ntz",
)

# Marts

LEDGER_AMOUNTS = (
    "orders_total_sum",
    "order_processing_fee",
    "courier_order_sum",
    "courier_tips_sum",
    "courier_reward_sum",
)
SETTLEMENT_AMOUNTS = (
    "orders_total_sum",
    "orders_bonus_payment_sum",
    "orders_bonus_granted_sum",
    "order_processing_fee",
    "restaurant_reward_sum",
)

COURIER_LEDGER = TableSpec(
    "mart_courier_ledger",
    """courier_id bigint, courier_key string, courier_name string, settlement_year int, settlement_month int,
    orders_count bigint, orders_total_sum decimal(14,2), rate_avg decimal(14,2),
    order_processing_fee decimal(14,2), courier_order_sum decimal(14,2), courier_tips_sum decimal(14,2),
    courier_reward_sum decimal(14,2)""",
    key=("courier_key", "settlement_year", "settlement_month"),
    rules=_payout_rules("courier_name", LEDGER_AMOUNTS),
    period="make_date(settlement_year, settlement_month, 1)",
)
RESTAURANT_SETTLEMENT = TableSpec(
    "mart_restaurant_settlement",
    """restaurant_id bigint, restaurant_key string, restaurant_name string, settlement_date date,
    orders_count bigint, orders_total_sum decimal(14,2), orders_bonus_payment_sum decimal(14,2),
    orders_bonus_granted_sum decimal(14,2), order_processing_fee decimal(14,2),
    restaurant_reward_sum decimal(14,2)""",
    key=("restaurant_key", "settlement_date"),
    rules=(
        *_payout_rules("restaurant_name", SETTLEMENT_AMOUNTS),
        year_in_calendar("settlement_date"),
    ),
    period="settlement_date",
)
SETTLEMENT_HISTORY = TableSpec(
    "settlement_history",
    """restaurant_key string, settlement_date date, orders_count bigint, distinct_orders bigint,
    orders_total_sum decimal(38,2), orders_bonus_payment_sum decimal(38,2),
    orders_bonus_granted_sum decimal(38,2), order_processing_fee decimal(38,2),
    restaurant_reward_sum decimal(38,2), payable boolean""",
    key=("restaurant_key", "settlement_date"),
    period="settlement_date",
)
