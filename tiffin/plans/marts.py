"""The courier and restaurant payout marts.

Facts are aggregated per payee before names are joined from the dimensions, and amounts are rounded only once.
Each mart is partitioned by period, and rerunning a period overwrites only that partition.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, month, year

from tiffin.functions.calendar import (
    INITIAL_CURSOR,
    next_settlement,
    previous_month,
    in_time_range,
)
from tiffin.functions.money import (
    round_to_cents,
    courier_payout,
    exact_mean,
    processing_fee,
    restaurant_reward,
)
from tiffin.functions.tariff import COURIER_TARIFF, Tariff, delivery_reward
from tiffin.operators.constraints import OnViolation, enforce_constraints, validate_rows
from tiffin.operators.cursors import is_after_cursor
from tiffin.operators.joins import lookup_join
from tiffin.operators.merge import union_by_name
from tiffin.plans import tables
from tiffin.session import run_concurrently
from tiffin.storage import Layer, Table, TableSpec


def build_courier_ledger(
    deliveries: DataFrame, couriers: DataFrame, tariff: Tariff = COURIER_TARIFF
) -> DataFrame:
    """Aggregate deliveries by courier and delivery month, without applying the ledger's constraints.

    Each delivery's reward is based on its own rating. The processing fee is reported but not deducted.
    """
    month_columns = year("delivery_ts").alias("settlement_year"), month(
        "delivery_ts"
    ).alias("settlement_month")
    order_total = F.sum("order_sum")
    tips = F.sum("tip_sum")
    earnings = F.sum(delivery_reward(col("rate"), col("order_sum"), tariff))
    totals = deliveries.groupBy("courier_key", *month_columns).agg(
        count("*").alias("orders_count"),
        round_to_cents(order_total).alias("orders_total_sum"),
        exact_mean(col("rate")).cast("decimal(14,2)").alias("rate_avg"),
        round_to_cents(processing_fee(order_total)).alias("order_processing_fee"),
        round_to_cents(earnings).alias("courier_order_sum"),
        round_to_cents(tips).alias("courier_tips_sum"),
        round_to_cents(courier_payout(earnings, tips)).alias("courier_reward_sum"),
    )
    return totals.join(_select_payees(couriers, "courier"), "courier_key")


def compute_settlement_totals(
    lines: DataFrame, group_by: Sequence[str], order: str
) -> DataFrame:
    """Aggregate sales ``lines`` into settlement totals per group.

    ``orders_count`` counts lines, as the settlement report always has. ``distinct_orders`` counts the
    distinct values of the ``order`` column, and is pruned from the plan unless it is selected.
    """
    sales_total = F.sum("total_sum")
    points_spent = F.sum("bonus_payment")
    return lines.groupBy(*group_by).agg(
        count("*").alias("orders_count"),
        count_distinct(order).alias("distinct_orders"),
        round_to_cents(sales_total).alias("orders_total_sum"),
        round_to_cents(points_spent).alias("orders_bonus_payment_sum"),
        round_to_cents(F.sum("bonus_grant")).alias("orders_bonus_granted_sum"),
        round_to_cents(processing_fee(sales_total)).alias("order_processing_fee"),
        round_to_cents(restaurant_reward(sales_total, points_spent)).alias(
            "restaurant_reward_sum"
        ),
    )


def build_restaurant_settlement(
    lines: DataFrame, restaurants: DataFrame, as_of: datetime, order: str = "order_key"
) -> DataFrame:
    """Aggregate the lines settled at ``as_of`` by restaurant, without applying constraints."""
    totals = compute_settlement_totals(lines, ["restaurant_key"], order).withColumn(
        "settlement_date", lit(as_of.date())
    )
    return totals.join(_select_payees(restaurants, "restaurant"), "restaurant_key")


def build_monthly_settlements(closed_sales: DataFrame) -> DataFrame:
    """Compute settlements by restaurant and month. Those with a negative reward are not ``payable``."""
    dated_sales = closed_sales.withColumn(
        "settlement_date", next_settlement(col("order_ts")).cast("date")
    )
    totals = compute_settlement_totals(
        dated_sales, ["restaurant_key", "settlement_date"], "order_key"
    )
    return totals.withColumn("payable", col("restaurant_reward_sum") >= 0)


def load_courier_ledger(
    warehouse: Layer,
    marts: Layer,
    as_of: datetime,
    *,
    tariff: Tariff = COURIER_TARIFF,
    since: datetime | None = None,
    on_violation: OnViolation = OnViolation.REJECT,
) -> Table:
    """Settle the calendar month before ``as_of``, optionally limited to deliveries after ``since``."""
    start, end = previous_month(as_of)
    period_filter = in_time_range(col("ts"), start, end)
    if since is not None:
        period_filter &= is_after_cursor("ts", since)
    ts_id_range = _calendar_id_range(warehouse, tables.DELIVERY_ROLE, period_filter)
    deliveries = (
        warehouse.table(tables.DELIVERIES)
        .read()
        .filter(col("delivery_ts_id").between(*ts_id_range))
    )
    ledger = build_courier_ledger(
        deliveries, warehouse.table(tables.COURIERS).read(), tariff
    )
    return _publish(
        ledger, marts, tables.COURIER_LEDGER, on_violation, periods=[start.date()]
    )


def rebuild_courier_ledger(
    warehouse: Layer,
    marts: Layer,
    *,
    tariff: Tariff = COURIER_TARIFF,
    on_violation: OnViolation = OnViolation.REJECT,
) -> Table:
    """Overwrite every month of the ledger in one pass over the deliveries."""
    deliveries = warehouse.table(tables.DELIVERIES).read()
    couriers = warehouse.table(tables.COURIERS).read()
    return _publish(
        build_courier_ledger(deliveries, couriers, tariff),
        marts,
        tables.COURIER_LEDGER,
        on_violation,
    )


def settled_until(marts: Layer, as_of: datetime) -> datetime:
    """Return the run time of the latest restaurant settlement with an earlier date than ``as_of``."""
    run_times = marts.table(tables.RESTAURANT_SETTLEMENT).progress.cursors.values()
    return max(
        (run_time for run_time in run_times if run_time.date() < as_of.date()),
        default=INITIAL_CURSOR,
    )


def in_period(ts_column: str, since: datetime, as_of: datetime) -> Column:
    """Return the predicate ``since < ts_column <= as_of``."""
    return is_after_cursor(ts_column, since) & ~is_after_cursor(ts_column, as_of)


def load_restaurant_settlement(
    warehouse: Layer,
    marts: Layer,
    as_of: datetime,
    *,
    distinct_orders: bool = False,
    on_violation: OnViolation = OnViolation.REJECT,
) -> Table:
    """Settle the closed orders placed since the latest settlement with an earlier date, up to ``as_of``.

    With ``distinct_orders``, ``orders_count`` counts orders instead of order lines.

    Each period starts where the previous one ends. Once a later settlement exists, this one can only be
    rerun with its original run time, since moving the boundary would double-pay or skip some sales.
    """
    run_times = marts.table(tables.RESTAURANT_SETTLEMENT).progress.cursors.values()
    later_dates = [
        run_time.date() for run_time in run_times if run_time.date() > as_of.date()
    ]
    if later_dates and as_of not in run_times:
        raise ValueError(
            f"A settlement at {as_of} would move the start of the one of {min(later_dates)}."
        )
    ts_id_range = _calendar_id_range(
        warehouse,
        tables.ORDER_ROLE,
        in_period("ts", settled_until(marts, as_of), as_of),
    )
    period_orders = (
        warehouse.table(tables.ORDERS)
        .read()
        .filter(col("timestamp_id").between(*ts_id_range))
    )
    closed_orders = period_orders.filter(col("order_status") == tables.CLOSED)
    # Ids increase with each load, so this range filter skips sales files from earlier periods.
    sales = (
        warehouse.table(tables.SALES)
        .read()
        .filter(col("order_id").between(*_id_range(closed_orders)))
    )
    lines = lookup_join(
        sales,
        closed_orders.select(col("id").alias("order_id"), "restaurant_key"),
        ["order_id"],
    )

    settlement = build_restaurant_settlement(
        lines, warehouse.table(tables.RESTAURANTS).read(), as_of, order="order_id"
    )
    if distinct_orders:
        settlement = settlement.withColumn("orders_count", col("distinct_orders"))
    return _publish(
        settlement.drop("distinct_orders"),
        marts,
        tables.RESTAURANT_SETTLEMENT,
        on_violation,
        periods=[as_of.date()],
        cursors={as_of.date().isoformat(): as_of},
    )


def settle_month(
    warehouse: Layer,
    marts: Layer,
    as_of: datetime,
    on_violation: OnViolation = OnViolation.REJECT,
) -> DataFrame:
    """Load both marts as independent concurrent jobs and return the stored payouts."""
    loaders = {"courier": load_courier_ledger, "restaurant": load_restaurant_settlement}
    jobs = {
        payee_type: partial(loader, warehouse, marts, as_of, on_violation=on_violation)
        for payee_type, loader in loaders.items()
    }
    periods = {"courier": previous_month(as_of)[0].date(), "restaurant": as_of.date()}
    return union_by_name(
        mart.read(period=periods[payee_type]).select(
            lit(payee_type).alias("payee_type"),
            col(f"{payee_type}_key").alias("payee_key"),
            col(f"{payee_type}_name").alias("payee_name"),
            "orders_count",
            "orders_total_sum",
            "order_processing_fee",
            col(f"{payee_type}_reward_sum").alias("payout"),
        )
        for payee_type, mart in run_concurrently(marts.spark, jobs).items()
    )


def _select_payees(dimension: DataFrame, payee_type: str) -> DataFrame:
    """Select a dimension's business key, name and surrogate id (if present) under the mart column names."""
    surrogate_columns = (
        [col("id").alias(f"{payee_type}_id")] if "id" in dimension.columns else []
    )
    return dimension.select(
        col(f"{payee_type}_id").alias(f"{payee_type}_key"),
        f"{payee_type}_name",
        *surrogate_columns,
    )


def _calendar_id_range(
    warehouse: Layer, role: int, period_filter: Column
) -> tuple[int | None, int | None]:
    """Return a period's min and max calendar id. Unlike a join, a range is pushed down to the fact scan."""
    return _id_range(
        warehouse.table(tables.CALENDAR)
        .read()
        .filter((col("special_mark") == role) & period_filter)
    )


def _id_range(df: DataFrame) -> tuple[int | None, int | None]:
    return tuple(df.agg(F.min("id"), F.max("id")).first())


def _publish(
    df: DataFrame,
    marts: Layer,
    spec: TableSpec,
    on_violation: OnViolation,
    periods: Sequence[date] | None = None,
    cursors: Mapping[str, datetime] | None = None,
) -> Table:
    validated = enforce_constraints(
        validate_rows(df, spec.rules), on_violation, spec.name
    )
    marts.create(spec)
    mart = marts.table(spec)
    mart.replace(validated, periods, cursors)
    return mart
