"""Operations reports: order status durations, delivery times and peak concurrent orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    percentile_approx,
    size,
    sort_array,
    struct,
    to_date,
    transform,
)

from tiffin.functions.calendar import minutes_between, month_start, seconds_between
from tiffin.operators.documents import compute_once
from tiffin.operators.quantiles import exact_percentiles
from tiffin.operators.running import running_sum
from tiffin.plans.views import open_views

PERCENTILES = (50, 90, 99)

# Accuracy for percentile_approx: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000


def summarise_status_transitions(orders: DataFrame) -> DataFrame:
    """Compute the count and the mean and maximum duration of each status transition per restaurant.

    Each status history is sorted within its row, so only partial aggregates are shuffled.
    """
    indexed_statuses = transform(
        "statuses",
        lambda event, index: struct(event.ts, index.alias("index"), event.status),
    )
    history = sort_array(
        F.filter(
            indexed_statuses,
            lambda event: event.ts.isNotNull() & event.status.isNotNull(),
        )
    )
    valid_orders = orders.select(
        col("restaurant.id").alias("restaurant_key"), "statuses"
    ).dropna()
    histories = compute_once(valid_orders, {"history": history}).filter(
        size("history") > 1
    )

    num_pairs = size("history") - 1
    pairs = arrays_zip(
        F.slice("history", 1, num_pairs).alias("old"),
        F.slice("history", 2, num_pairs).alias("new"),
    )
    duration_seconds = seconds_between(col("old.ts"), col("new.ts"))
    return (
        histories.select("restaurant_key", inline(pairs))
        .groupBy(
            "restaurant_key",
            col("old.status").alias("from_status"),
            col("new.status").alias("to_status"),
        )
        .agg(
            count("*").alias("transitions"),
            (F.sum(duration_seconds).cast("double") / count("*")).alias("mean_seconds"),
            F.max(duration_seconds).cast("double").alias("max_seconds"),
        )
    )


def compute_delivery_time_percentiles(
    timed_deliveries: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute monthly median and p90 delivery times per restaurant. Unknown restaurants share a null key."""
    order_restaurants = orders.select(
        col("object_id").alias("order_id"), col("restaurant.id").alias("restaurant_key")
    )
    deliveries = timed_deliveries.join(order_restaurants, "order_id", "left").select(
        "order_id",
        "restaurant_key",
        month_start(col("delivery_ts")).alias("month_start"),
        "minutes",
        "rate",
    )
    group_keys = ["restaurant_key", "month_start"]
    return exact_percentiles(
        deliveries,
        group_keys,
        "minutes",
        "order_id",
        {"median_minutes": 50, "p90_minutes": 90},
        count("*").alias("deliveries"),
        count_if(col("minutes") > 60).alias("over_hour"),
        avg("rate").alias("rate_avg"),
    ).select(
        *group_keys,
        "deliveries",
        "median_minutes",
        "p90_minutes",
        "over_hour",
        "rate_avg"
    )


def compute_peak_open_orders(timed_deliveries: DataFrame) -> DataFrame:
    """Compute the daily peak number of orders awaiting delivery, measured whenever an order is placed."""
    events = timed_deliveries.selectExpr(
        "stack(2, order_ts, 1, delivery_ts, -1) AS (moment, change)"
    )
    net_changes = events.groupBy("moment").agg(
        F.sum("change").alias("change"), count_if(col("change") > 0).alias("placed")
    )
    open_counts = running_sum(
        net_changes, [], ["moment"], col("change"), "open"
    ).filter("placed > 0")
    return open_counts.groupBy(to_date("moment").alias("order_date")).agg(
        F.sum("placed").alias("orders_placed"),
        F.max("open").alias("peak_open"),
        min_by("moment", struct(-col("open"), "moment")).alias("peak_ts"),
    )


def estimate_monthly_quantiles(deliveries: DataFrame) -> DataFrame:
    """Estimate monthly percentiles of delivery minutes and order totals using bounded-size sketches."""
    measures = deliveries.select(
        month_start(col("delivery_ts")).alias("month_start"),
        minutes_between(col("order_ts"), col("delivery_ts")).alias("minutes"),
        col("order_sum").cast("double"),
    ).unpivot("month_start", ["minutes", "order_sum"], "measure", "value")
    estimates = percentile_approx(
        "value", [percent / 100 for percent in PERCENTILES], _RANK_ACCURACY
    )
    return (
        measures.dropna()
        .groupBy("month_start", "measure")
        .agg(count("*").alias("value_count"), estimates.alias("estimate"))
        .withColumn("percentile", lit(list(PERCENTILES)))
        .select(
            "month_start",
            "measure",
            "value_count",
            inline(arrays_zip("percentile", "estimate")),
        )
        .select("month_start", "measure", "percentile", "value_count", "estimate")
    )


def order_stage_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report order status transitions and their durations for each restaurant."""
    return summarise_status_transitions(open_views(spark, source_dir).latest_orders())


def restaurant_delivery_times(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Report each restaurant's monthly delivery times and ratings."""
    views = open_views(spark, source_dir, root)
    return compute_delivery_time_percentiles(
        views.timed_deliveries(), views.latest_orders()
    )


def daily_peak_open_orders(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Report the daily peak number of open orders for courier capacity planning."""
    return compute_peak_open_orders(
        open_views(spark, source_dir, root).timed_deliveries()
    )


def approx_delivery_quantiles(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate the monthly median, p90 and p99 of delivery times and order totals."""
    return estimate_monthly_quantiles(
        open_views(spark, source_dir, root).staged_deliveries()
    )
