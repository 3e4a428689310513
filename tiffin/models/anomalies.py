"""Rank monthly payouts by anomaly score for review before payment.

Each payee-month has a few signals, such as mean order value or tip share. Each signal's baseline is computed
across all months from a peer group with the same payee type and a similar order count, because a month with
three orders has much higher variance than one with three hundred.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    map_from_arrays,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
)

from tiffin.functions.calendar import month_start
from tiffin.functions.money import (
    round_to_cents,
    courier_payout,
    restaurant_reward,
    total,
)
from tiffin.functions.tariff import delivery_reward
from tiffin.operators.joins import lookup_join
from tiffin.operators.merge import union_by_name
from tiffin.operators.running import running_sum
from tiffin.plans.views import open_views
from tiffin.session import materialize

# Peer groups use log2 buckets of order count (1, 2-3, 4-7, ...). This last bucket holds all larger counts.
_MAX_SIZE_CLASS = 5

# Distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
_INTERDECILE_WIDTH = 2.563

# Lower bound on the spread of every signal. Signals are ratios, ratings or log-scaled values.
_MIN_SPREAD = 0.05


def build_monthly_courier_features(deliveries: DataFrame) -> DataFrame:
    """Aggregate the payout and anomaly signals per courier and month."""
    earnings = F.sum(delivery_reward(col("rate"), col("order_sum")))
    payee_key = col("courier_key").alias("payee_key")
    return deliveries.groupBy(
        payee_key, month_start(col("delivery_ts")).alias("month_start")
    ).agg(
        lit("courier").alias("payee_type"),
        count("*").alias("orders_count"),
        round_to_cents(courier_payout(earnings, total("tip_sum"))).alias("payout"),
        _build_signal_map(
            mean_order=asinh(avg("order_sum")),
            tip_share=_share("tip_sum", "order_sum"),
            mean_rating=avg("rate"),
        ),
    )


def build_monthly_restaurant_features(closed_sales: DataFrame) -> DataFrame:
    """Aggregate the payout and anomaly signals per restaurant and calendar month."""
    order_count = count_distinct("order_key")
    payee_key = col("restaurant_key").alias("payee_key")
    return closed_sales.groupBy(
        payee_key, month_start(col("order_ts")).alias("month_start")
    ).agg(
        lit("restaurant").alias("payee_type"),
        order_count.alias("orders_count"),
        round_to_cents(
            restaurant_reward(F.sum("total_sum"), F.sum("bonus_payment"))
        ).alias("payout"),
        _build_signal_map(
            mean_order=asinh(F.sum("total_sum") / order_count),
            bonus_spent_share=_share("bonus_payment", "total_sum"),
            bonus_granted_share=_share("bonus_grant", "total_sum"),
        ),
    )


def score_monthly_anomalies(monthly_features: DataFrame) -> DataFrame:
    """Score each payee-month by the L2 norm of its robust z-scores relative to the peer group medians.

    ``main_signal`` is the signal with the largest absolute z-score and ``deviation`` is its signed z-score.
    ``review_rank`` ranks payees by descending score within each payee type and month.
    """
    base_cols = ("payee_type", "payee_key", "month_start", "orders_count", "payout")
    size_class = least(floor(log2("orders_count")), lit(_MAX_SIZE_CLASS)).alias(
        "size_class"
    )
    signal_values = materialize(monthly_features).select(
        *base_cols, size_class, explode("signals").alias("signal", "value")
    )

    peer_keys = ["payee_type", "size_class", "signal"]
    deciles = percentile_approx("value", [0.1, 0.5, 0.9])
    spread = greatest((deciles[2] - deciles[0]) / _INTERDECILE_WIDTH, lit(_MIN_SPREAD))
    baselines = signal_values.groupBy(*peer_keys).agg(
        deciles[1].alias("median"), spread.alias("spread")
    )

    z_score = coalesce((col("value") - col("median")) / col("spread"), lit(0.0))
    top_signal = F.max(
        struct(
            F.abs(z_score),
            col("signal").alias("main_signal"),
            z_score.alias("deviation"),
        )
    )
    scored = (
        lookup_join(signal_values, baselines, peer_keys)
        .groupBy(*base_cols)
        .agg(
            sqrt(F.sum(z_score * z_score)).alias("score"), top_signal.alias("furthest")
        )
        .select(*base_cols, "score", "furthest.main_signal", "furthest.deviation")
    )
    return running_sum(
        scored,
        ["payee_type", "month_start"],
        [desc("score"), "payee_key"],
        lit(1),
        "review_rank",
    )


def payout_anomaly_scores(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Rank couriers and restaurants each month by anomalies in order value, tips, ratings or bonus points."""
    views = open_views(spark, source_dir, root)
    return score_monthly_anomalies(
        union_by_name(
            [
                build_monthly_courier_features(views.deliveries()),
                build_monthly_restaurant_features(views.closed_sales()),
            ]
        )
    )


def _share(numerator: str, denominator: str) -> Column:
    """Return the ratio of two column sums, asinh-transformed to dampen values far above 1."""
    return asinh(
        try_divide(total(numerator).cast("double"), F.sum(denominator).cast("double"))
    )


def _build_signal_map(**signals: Column) -> Column:
    values = [value.cast("double") for value in signals.values()]
    return map_from_arrays(lit(list(signals)), array(*values)).alias("signals")
