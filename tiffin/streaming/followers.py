"""Incremental loads for tables downstream of the streaming staging loads.

Each downstream load reads only the committed batches it has not processed, so every row is counted exactly
once, regardless of which stream staged it or how often the load runs.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tiffin.functions.calendar import month_start, next_settlement
from tiffin.functions.money import (
    round_to_cents,
    courier_payout,
    processing_fee,
    restaurant_reward,
    total,
)
from tiffin.functions.tariff import delivery_reward
from tiffin.operators.constraints import passes_all_rules
from tiffin.operators.joins import lookup_join
from tiffin.operators.merge import merge_aggregates, union_by_name
from tiffin.plans import staging, tables
from tiffin.plans.staging import StagingLoad
from tiffin.plans.tables import Layers
from tiffin.plans.warehouse import SalesLoad, load_warehouse
from tiffin.session import materialize
from tiffin.sources.outbox import payment_lines
from tiffin.storage import Increment, Table, TableSpec

PAYMENTS = TableSpec(
    "payments",
    "order_id string, event_id bigint, event_ts timestamp_ntz",
    key=("order_id", "event_id"),
)
PAYMENT_MATCHES = TableSpec(
    "payment_matches", "event_id bigint, order_id string", key=("event_id",)
)
RESTAURANT_TOTALS = TableSpec(
    "restaurant_totals",
    """restaurant_key string, line_count bigint, total_sum decimal(38,2), bonus_payment decimal(38,2),
    last_event_id bigint""",
    key=("restaurant_key",),
)
# Store running totals unrounded so the result does not depend on batch boundaries.
COURIER_TOTALS = TableSpec(
    "courier_totals",
    "courier_id string, month_start date, deliveries bigint, earnings decimal(28,8), tips decimal(26,6)",
    key=("courier_id", "month_start"),
)
COURIER_PAYABLES = TableSpec(
    "courier_dues",
    """payee_key string, period_date date, orders_count bigint, order_sum decimal(26,6),
    earnings decimal(28,8), tip_sum decimal(26,6)""",
    key=("payee_key", "period_date"),
)
RESTAURANT_PAYABLES = TableSpec(
    "restaurant_dues",
    """payee_key string, period_date date, orders_count bigint, total_sum decimal(38,2),
    bonus_payment decimal(38,2)""",
    key=("payee_key", "period_date"),
)

# Maximum gap between a payment event and its delivery, and the delay from its order after which it is late.
PAYMENT_WINDOW = timedelta(hours=24)


class DownstreamLoad(NamedTuple):
    """The staging dependencies of a set of downstream tables, and the function that updates those tables."""

    loads: tuple[StagingLoad, ...]
    catch_up: Callable[[Layers], None]


def _load_sales(layers: Layers) -> None:
    def select_sales_measures(lines_df: DataFrame) -> DataFrame:
        return _join_closed_orders(layers, lines_df).selectExpr(
            "restaurant_key",
            "1 AS line_count",
            "total_sum",
            "bonus_payment",
            "event_id AS last_event_id",
        )

    sales_load = SalesLoad(layers.staging, layers.warehouse)
    sales_load.run()
    agg_exprs = [
        *_build_sum_columns("line_count", "total_sum", "bonus_payment"),
        F.max("last_event_id").alias("last_event_id"),
    ]
    _update_totals(
        layers.marts.table(RESTAURANT_TOTALS),
        sales_load.table,
        select_sales_measures,
        agg_exprs,
    )


def _update_courier_earnings(layers: Layers) -> None:
    def select_delivery_measures(deliveries_df: DataFrame) -> DataFrame:
        return deliveries_df.select(
            "courier_id",
            month_start(col("delivery_ts")).alias("month_start"),
            lit(1).alias("deliveries"),
            delivery_reward(col("rate"), col("order_sum")).alias("earnings"),
            col("tip_sum").alias("tips"),
        )

    staged_deliveries = layers.staging.table(tables.STG_DELIVERIES)
    agg_exprs = [total(name).alias(name) for name in ("deliveries", "earnings", "tips")]
    _update_totals(
        layers.marts.table(COURIER_TOTALS),
        staged_deliveries,
        select_delivery_measures,
        agg_exprs,
    )


def _match_payments(layers: Layers) -> None:
    payments = layers.staging.table(PAYMENTS)
    matches = layers.marts.table(PAYMENT_MATCHES)
    event_increment = Increment(payments, layers.staging.table(tables.STG_EVENTS))
    if event_increment.has_news():
        lines_df = payment_lines(event_increment.new_rows(tables.STG_EVENTS))
        payments.append(
            lines_df.filter("line_no = 1 AND order_id IS NOT NULL"),
            event_increment.cursors,
        )
    match_increment = Increment(
        matches, payments, layers.staging.table(tables.STG_DELIVERIES)
    )
    if match_increment.has_news():
        matches.append(_find_new_matches(match_increment), match_increment.cursors)


def _load_facts_and_payables(layers: Layers) -> None:
    def select_courier_measures(deliveries_df: DataFrame) -> DataFrame:
        earnings = delivery_reward(col("rate"), col("order_sum")).alias("earnings")
        payee_period_columns = _build_payee_period_columns(
            "courier_key", month_start(col("delivery_ts"))
        )
        return deliveries_df.select(
            *payee_period_columns, "order_sum", earnings, "tip_sum"
        )

    def select_restaurant_measures(lines_df: DataFrame) -> DataFrame:
        payee_period_columns = _build_payee_period_columns(
            "restaurant_key", next_settlement(col("order_ts"))
        )
        return _join_closed_orders(layers, lines_df).select(
            *payee_period_columns, "total_sum", "bonus_payment"
        )

    load_warehouse(layers.staging, layers.warehouse)
    for payables_spec, fact_spec, select_measures, amount_columns in (
        (
            COURIER_PAYABLES,
            tables.DELIVERIES,
            select_courier_measures,
            ("order_sum", "earnings", "tip_sum"),
        ),
        (
            RESTAURANT_PAYABLES,
            tables.SALES,
            select_restaurant_measures,
            ("total_sum", "bonus_payment"),
        ),
    ):
        agg_exprs = _build_sum_columns("orders_count", *amount_columns)
        _update_totals(
            layers.marts.table(payables_spec),
            layers.warehouse.table(fact_spec),
            select_measures,
            agg_exprs,
        )


# Loads the sales fact table against the currently stored dimensions and updates `RESTAURANT_TOTALS`.
SALES = DownstreamLoad((staging.EVENTS,), _load_sales)

# Updates `COURIER_TOTALS`, including couriers that have no courier record yet.
COURIER_EARNINGS = DownstreamLoad((staging.DELIVERIES,), _update_courier_earnings)

# Updates `PAYMENT_MATCHES` with payment events that occur within a day of their order's delivery.
PAYMENT_MATCHING = DownstreamLoad((staging.DELIVERIES, staging.EVENTS), _match_payments)

# Loads all dimensions and facts, plus the payables for `get_amounts_due`. Uses whichever users are already staged.
WAREHOUSE = DownstreamLoad(
    (
        staging.EVENTS,
        staging.ORDERS,
        staging.RESTAURANTS,
        staging.COURIERS,
        staging.DELIVERIES,
    ),
    _load_facts_and_payables,
)


def get_amounts_due(layers: Layers) -> DataFrame:
    """Return the `WAREHOUSE` payables per payee and period, excluding courier months that fail the ledger rules."""
    order_sum = col("order_sum")
    earnings = col("earnings")
    tips = col("tip_sum")
    courier_names_df = (
        layers.warehouse.table(tables.COURIERS)
        .read()
        .selectExpr("courier_id AS payee_key", "courier_name")
    )
    ledger_columns = {
        "orders_total_sum": round_to_cents(order_sum),
        "order_processing_fee": round_to_cents(processing_fee(order_sum)),
        "courier_order_sum": round_to_cents(earnings),
        "courier_tips_sum": round_to_cents(tips),
        "courier_reward_sum": round_to_cents(courier_payout(earnings, tips)),
    }
    couriers_df = (
        layers.marts.table(COURIER_PAYABLES)
        .read()
        .join(courier_names_df, "payee_key")
        .withColumns(ledger_columns)
    )
    settlement_columns = {
        "orders_total_sum": col("total_sum"),
        "restaurant_reward_sum": round_to_cents(
            restaurant_reward(col("total_sum"), col("bonus_payment"))
        ),
    }
    payables_by_type = {
        "courier": couriers_df.filter(passes_all_rules(tables.COURIER_LEDGER.rules)),
        "restaurant": layers.marts.table(RESTAURANT_PAYABLES)
        .read()
        .withColumns(settlement_columns),
    }
    common_columns = ("payee_key", "period_date", "orders_count", "orders_total_sum")
    return union_by_name(
        df.selectExpr(
            f"'{payee_type}' AS payee_type",
            *common_columns,
            f"{payee_type}_reward_sum AS amount_due",
        )
        for payee_type, df in payables_by_type.items()
    )


def _build_payee_period_columns(payee_column: str, period: Column) -> list[Column]:
    return [
        col(payee_column).alias("payee_key"),
        period.cast("date").alias("period_date"),
        lit(1).alias("orders_count"),
    ]


def _build_sum_columns(*column_names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in column_names]


def _join_closed_orders(layers: Layers, lines_df: DataFrame) -> DataFrame:
    orders_df = layers.warehouse.table(tables.ORDERS).read_for(
        lines_df.select("order_key")
    )
    closed_orders_df = orders_df.filter(col("order_status") == tables.CLOSED)
    return lookup_join(
        lines_df,
        closed_orders_df.select("order_key", "restaurant_key", "order_ts"),
        ["order_key"],
    )


def _update_totals(
    target: Table,
    source: Table,
    select_measures: Callable[[DataFrame], DataFrame],
    agg_exprs: Sequence[Column],
) -> None:
    """Aggregate unprocessed ``source`` rows and merge them into the running totals in ``target``."""
    increment = Increment(target, source)
    key = target.spec.key
    if increment.has_news():
        # Aggregate and materialize first, or looking up the affected totals would rerun the join on all new facts.
        delta_df = materialize(
            select_measures(increment.new_rows(source.spec))
            .groupBy(*key)
            .agg(*agg_exprs)
        )
        target.upsert(
            merge_aggregates(
                target.read_for(delta_df.select(*key)), delta_df, key, agg_exprs
            ),
            increment.cursors,
        )


def _find_new_matches(increment: Increment) -> DataFrame:
    """Join new payments to all deliveries and old payments to new deliveries, emitting each pair once."""
    new_payments_df = increment.new_rows(PAYMENTS)
    new_deliveries_df = increment.new_rows(tables.STG_DELIVERIES)
    all_deliveries_df = increment[tables.STG_DELIVERIES].read_for(
        new_payments_df.select("order_id")
    )
    old_payments_df = (
        increment[PAYMENTS]
        .read_for(new_deliveries_df.select("order_id"))
        .filter(increment.is_old(PAYMENTS))
    )
    within_window = F.abs(col("event_ts") - col("delivery_ts")) <= lit(PAYMENT_WINDOW)
    return union_by_name(
        lookup_join(
            payments_df,
            deliveries_df.select("order_id", "delivery_ts"),
            ["order_id"],
            where=within_window,
        )
        for payments_df, deliveries_df in (
            (new_payments_df, all_deliveries_df),
            (old_payments_df, new_deliveries_df),
        )
    )
