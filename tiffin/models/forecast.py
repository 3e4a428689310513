"""Top-down forecasting of daily orders per restaurant.

A single restaurant's daily counts are too noisy to estimate trend or weekly seasonality, so both are fitted
at market level. The market forecast is then allocated to restaurants by their recent market share.
"""

from collections.abc import Mapping
from datetime import date, datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    greatest,
    lit,
    posexplode,
    try_divide,
)

from tiffin.models import DEFAULT_CUTOFF
from tiffin.plans.views import open_views
from tiffin.session import materialize

HORIZON_DAYS = 28
ACTIVE_DAYS = 28
MARKET_WEEKS = 12

# Half-life of the exponential decay applied to past orders when computing market share.
SHARE_HALF_LIFE_DAYS = 90

# Cap on the weekly growth factor, to avoid extrapolating a sudden ramp-up.
_MAX_GROWTH_FACTOR = 1.1


def forecast_market_orders(orders_by_day: Mapping[int, int]) -> list[float]:
    """Forecast daily market-wide orders from day 0, using the preceding `MARKET_WEEKS` weeks."""
    daily_orders = [orders_by_day.get(day, 0) for day in range(-7 * MARKET_WEEKS, 0)]
    orders_by_week = np.array(daily_orders, dtype=float).reshape(-1, 7)
    weekday_shares = (orders_by_week.sum(axis=0) + 1) / (orders_by_week.sum() + 7)

    weekly_totals = np.trim_zeros(orders_by_week.sum(axis=1), "f")
    week_offsets = np.arange(-len(weekly_totals), 0)
    growth = (
        np.exp(np.polyfit(week_offsets, np.log1p(weekly_totals), 1)[0])
        if len(weekly_totals) > 1
        else 1.0
    )
    growth = np.clip(growth, 1 / _MAX_GROWTH_FACTOR, _MAX_GROWTH_FACTOR)
    base_level = (
        weekly_totals.sum() / (growth**week_offsets).sum()
        if len(weekly_totals)
        else 0.0
    )
    return [
        float(base_level * growth ** (day // 7) * weekday_shares[day % 7])
        for day in range(HORIZON_DAYS)
    ]


def forecast_orders(orders: DataFrame, start_date: date) -> DataFrame:
    """Forecast four weeks from ``start_date`` for restaurants with an order in the preceding four weeks."""
    day = col("day")
    order_days = orders.select(
        col("restaurant.id").alias("restaurant_key"),
        datediff("order_date", lit(start_date)).alias("day"),
    )
    daily_orders = materialize(
        order_days.dropna()
        .groupBy("restaurant_key", "day")
        .agg(count("*").alias("orders"))
    )
    history = daily_orders.filter(day < 0)
    weight = F.sum(col("orders") * F.pow(2.0, day / SHARE_HALF_LIFE_DAYS)).alias(
        "weight"
    )

    # Collect one row per day in the lookback window, plus one row for all earlier days.
    market_day = greatest(day, lit(-7 * MARKET_WEEKS - 1)).alias("day")
    market_history = (
        history.groupBy(market_day)
        .agg(F.sum("orders").alias("orders"), weight)
        .collect()
    )
    market_forecast = forecast_market_orders(
        {row.day: row.orders for row in market_history}
    )
    market_share = try_divide("weight", lit(sum(row.weight for row in market_history)))

    active_restaurants = (
        history.groupBy("restaurant_key")
        .agg(weight, F.max(day).alias("last_day"))
        .filter(col("last_day") >= -ACTIVE_DAYS)
    )
    forecast_days = active_restaurants.select(
        "*", posexplode(lit(market_forecast)).alias("day", "market_orders")
    )
    return forecast_days.join(
        daily_orders.filter(day >= 0), ["restaurant_key", "day"], "left"
    ).select(
        "restaurant_key",
        date_add(lit(start_date), day).alias("forecast_date"),
        coalesce("orders", lit(0)).alias("actual_orders"),
        (col("market_orders") * market_share).alias("forecast_orders"),
    )


def forecast_restaurant_orders(
    spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return forecast and actual daily orders for each active restaurant."""
    return forecast_orders(open_views(spark, source_dir).latest_orders(), cutoff.date())
