"""Courier reports: pay under different tariffs, shifts and ratings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    floor,
    lag,
    lit,
    to_date,
    unix_date,
    when,
)

from tiffin.functions.calendar import (
    INITIAL_CURSOR,
    month_start,
    seconds_between,
    timestamp_ntz_literal,
)
from tiffin.functions.money import round_to_cents, exact_mean, total
from tiffin.functions.parsing import numeral
from tiffin.functions.tariff import (
    COURIER_TARIFF,
    Tariff,
    mean_rating_band,
    delivery_reward,
)
from tiffin.operators.joins import lookup_join
from tiffin.plans.views import open_views
from tiffin.session import materialize
from tiffin.sources.feeds import Feeds

MAX_SHIFT_GAP = timedelta(hours=2)
RATING_DAYS = 30


def compare_tariffs(
    deliveries: DataFrame, tariff: Tariff = COURIER_TARIFF
) -> DataFrame:
    """Compute each courier's monthly pay using strict bands, inclusive bands and the monthly mean rating.

    The mean rating's band is known only after aggregation, so pay is summed for every band in the same pass.
    """
    rate = col("rate")
    order_sum = col("order_sum")
    pay_per_band = [
        F.sum(
            when(order_sum.isNull(), lit(tariff[-1].floor)).otherwise(
                band.pay(order_sum)
            )
        )
        for band in tariff
    ]
    pay_by_mean = element_at(
        array(*pay_per_band), mean_rating_band(F.sum(rate), count("*"), tariff)
    )
    return deliveries.groupBy(
        "courier_id", month_start(col("delivery_ts")).alias("month_start")
    ).agg(
        count("*").alias("deliveries"),
        exact_mean(rate).cast("decimal(14,2)").alias("rate_avg"),
        round_to_cents(F.sum(delivery_reward(rate, order_sum, tariff))).alias(
            "pay_current"
        ),
        round_to_cents(
            F.sum(delivery_reward(rate, order_sum, tariff, inclusive=True))
        ).alias("pay_inclusive"),
        round_to_cents(pay_by_mean).alias("pay_by_mean"),
    )


def sessionise_shifts(
    deliveries: DataFrame, max_gap: timedelta = MAX_SHIFT_GAP
) -> DataFrame:
    """Sessionise each courier's deliveries into shifts, splitting on gaps longer than ``max_gap``.

    Timestamps are bucketed into intervals of ``max_gap``, so a bucket never spans two shifts. The window
    then processes one row per bucket, which limits skew when a whole fleet shares one courier account.
    """
    elapsed_seconds = seconds_between(
        timestamp_ntz_literal(INITIAL_CURSOR), col("delivery_ts")
    )
    time_bucket = floor(elapsed_seconds / int(max_gap.total_seconds())).alias("cell")
    bucketed = materialize(
        deliveries.select(
            "courier_id", time_bucket, "delivery_ts", "delivery_id", "tip_sum"
        )
    )

    courier_window = Window.partitionBy("courier_id").orderBy("cell")
    starts_shift = col("first_ts") - lag("last_ts").over(courier_window) > lit(max_gap)
    shift_by_bucket = (
        bucketed.groupBy("courier_id", "cell")
        .agg(
            F.min("delivery_ts").alias("first_ts"),
            F.max("delivery_ts").alias("last_ts"),
        )
        .withColumn("starts_shift", starts_shift)
        .select(
            "courier_id",
            "cell",
            count_if("starts_shift").over(courier_window).alias("shift"),
        )
    )
    return (
        lookup_join(bucketed, shift_by_bucket, ["courier_id", "cell"])
        .groupBy("courier_id", "shift")
        .agg(
            F.min("delivery_ts").alias("shift_start"),
            F.max("delivery_ts").alias("shift_end"),
            count("*").alias("deliveries"),
            count_distinct("delivery_id").alias("trips"),
            round_to_cents(total("tip_sum")).alias("tips"),
        )
        .drop("shift")
    )


def compute_rolling_ratings(
    deliveries: DataFrame, tariff: Tariff = COURIER_TARIFF
) -> DataFrame:
    """Compute the 30-day rolling mean rating and its tariff band for each day that a courier worked."""
    daily_totals = deliveries.groupBy(
        "courier_id", to_date("delivery_ts").alias("work_date")
    ).agg(count("*").alias("deliveries"), F.sum("rate").alias("points"))
    rolling_window = (
        Window.partitionBy("courier_id")
        .orderBy(unix_date("work_date"))
        .rangeBetween(1 - RATING_DAYS, 0)
    )
    rolling_totals = daily_totals.withColumns(
        {
            "deliveries_30d": F.sum("deliveries").over(rolling_window),
            "points": F.sum("points").over(rolling_window),
        }
    )
    rating_sum = col("points")
    delivery_count = col("deliveries_30d")
    band = mean_rating_band(rating_sum, delivery_count, tariff)
    return rolling_totals.withColumns(
        {"rate_30d": rating_sum / delivery_count, "band": band}
    ).drop("points")


def tiered_reward(
    spark: SparkSession, source_dir: str, tariff: Tariff = COURIER_TARIFF
) -> DataFrame:
    """Compute strict and inclusive rewards for all delivery feed records, including fractional ratings."""
    numeric_columns = [numeral(col(name)).alias(name) for name in ("rate", "order_sum")]
    rate = col("rate")
    order_sum = col("order_sum")
    return (
        Feeds(spark, source_dir)["delivery_feed"]
        .select("order_id", *numeric_columns)
        .withColumn(
            "reward", delivery_reward(rate, order_sum, tariff).cast("decimal(18,8)")
        )
        .withColumn(
            "reward_inclusive",
            delivery_reward(rate, order_sum, tariff, inclusive=True).cast(
                "decimal(18,8)"
            ),
        )
    )


def courier_tariff_comparison(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Report how pay would change if couriers were banded by their monthly mean rating."""
    return compare_tariffs(open_views(spark, source_dir, root).staged_deliveries())


def courier_shifts(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Reconstruct couriers' working shifts from the gaps between their deliveries."""
    return sessionise_shifts(open_views(spark, source_dir, root).staged_deliveries())


def courier_rolling_rating(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Report each courier's 30-day rolling mean rating."""
    return compute_rolling_ratings(
        open_views(spark, source_dir, root).staged_deliveries()
    )
