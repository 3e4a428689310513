"""Finance reports: platform margin, restaurant settlement history and debt carry-forward."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from tiffin.functions.calendar import month_start
from tiffin.functions.money import round_to_cents, courier_payout, processing_fee, total
from tiffin.functions.tariff import COURIER_TARIFF, Tariff, delivery_reward
from tiffin.operators.merge import union_by_name
from tiffin.plans.marts import build_monthly_settlements
from tiffin.plans.tables import SETTLEMENT_HISTORY, open_layers
from tiffin.plans.views import open_views


def compute_platform_margin(
    closed_sales: DataFrame, deliveries: DataFrame, tariff: Tariff = COURIER_TARIFF
) -> DataFrame:
    """Compute the monthly margin as restaurant fees plus tips minus courier payouts."""
    sales = closed_sales.select(
        month_start(col("order_ts")).alias("month_start"), "total_sum"
    )
    courier_reward = delivery_reward(col("rate"), col("order_sum"), tariff)
    costs = deliveries.select(
        month_start(col("delivery_ts")).alias("month_start"),
        courier_reward.alias("earned"),
        "tip_sum",
    )

    fees = processing_fee(total("total_sum"))
    tips = total("tip_sum")
    payout = courier_payout(total("earned"), tips)
    return (
        union_by_name([sales, costs])
        .groupBy("month_start")
        .agg(
            round_to_cents(total("total_sum")).alias("sales_total"),
            round_to_cents(fees).alias("restaurant_fees"),
            count("earned").alias("deliveries"),
            round_to_cents(tips).alias("tips"),
            round_to_cents(payout).alias("courier_payout"),
            round_to_cents(fees + tips - payout).alias("margin"),
        )
    )


def carry_forward_debts(settlements: DataFrame) -> DataFrame:
    """Compute each period's payout net of the debt carried forward from earlier negative periods.

    The cumulative payout always equals the maximum running total of rewards so far, floored at 0. This
    reduces the recurrence to two window functions over one row per restaurant and month.
    """
    restaurant_window = Window.partitionBy("restaurant_key").orderBy("settlement_date")
    preceding_window = restaurant_window.rowsBetween(Window.unboundedPreceding, -1)
    periods = (
        settlements.select(
            "restaurant_key",
            "settlement_date",
            col("restaurant_reward_sum").alias("reward"),
        )
        .withColumn("earned", F.sum("reward").over(restaurant_window))
        .withColumn(
            "paid_before", greatest(F.max("earned").over(preceding_window), lit(0))
        )
    )
    balance_due = col("earned") - col("paid_before")
    return periods.select(
        "restaurant_key",
        "settlement_date",
        "reward",
        round_to_cents(col("reward") - balance_due).alias("debt_before"),
        round_to_cents(greatest(balance_due, lit(0))).alias("payout"),
        round_to_cents(greatest(-balance_due, lit(0))).alias("debt_after"),
    )


def monthly_platform_margin(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Report the platform's monthly margin from restaurant fees and courier costs."""
    views = open_views(spark, source_dir, root)
    return compute_platform_margin(views.closed_sales(), views.deliveries())


def restaurant_settlement_backfill(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild and store every monthly restaurant settlement, flagging the periods that cannot be paid."""
    history_table = open_layers(spark, root).marts.table(SETTLEMENT_HISTORY)
    history_table.replace(
        build_monthly_settlements(open_views(spark, source_dir, root).closed_sales())
    )
    return history_table.published()


def settlement_carry_forward(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Carry a restaurant's negative settlement forward to later periods instead of rejecting it."""
    return carry_forward_debts(
        build_monthly_settlements(open_views(spark, source_dir, root).closed_sales())
    )
