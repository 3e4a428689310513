"""Payout adjustments for records that arrived after their period was settled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from tiffin.functions.calendar import month_start, next_settlement, settlement_timestamp
from tiffin.functions.money import (
    round_to_cents,
    courier_payout,
    restaurant_reward,
    total,
)
from tiffin.functions.tariff import COURIER_TARIFF, Tariff, delivery_reward
from tiffin.operators.joins import lookup_join
from tiffin.plans.tables import open_layers
from tiffin.plans.views import open_views
from tiffin.session import materialize
from tiffin.storage import Table, TableSpec

RESTATED_SETTLEMENTS = TableSpec(
    "restated_settlements",
    "restaurant_key string, settlement_date date, late_lines bigint, reward decimal(38,2)",
    key=("restaurant_key", "settlement_date"),
)


def restate_settlements(closed_sales: DataFrame, table: Table) -> DataFrame:
    """Write the original settlements, upsert periods with late sales lines, and return the adjustments.

    A line is late if its event was published after the settlement that its order belongs to.
    """
    lines = closed_sales.withColumn("settled_at", next_settlement(col("order_ts")))
    is_late = col("event_ts") > col("settled_at")
    line_reward = restaurant_reward(col("total_sum"), col("bonus_payment"))
    period_totals = materialize(
        lines.groupBy(
            "restaurant_key", col("settled_at").cast("date").alias("settlement_date")
        ).agg(
            count_if(is_late).alias("late_lines"),
            round_to_cents(F.sum(line_reward)).alias("reward"),
            round_to_cents(F.sum(when(~is_late, line_reward))).alias("reward_on_time"),
        )
    )

    on_time_totals = period_totals.withColumns(
        {"reward": col("reward_on_time"), "late_lines": lit(0)}
    )
    table.replace(on_time_totals.filter("reward IS NOT NULL"))
    original_settlements = table.read()
    original_batch = table.progress.batch
    table.upsert(period_totals.filter("late_lines > 0"))

    join_keys = list(table.spec.key)
    changes = table.read(after_batch=original_batch).join(
        original_settlements.select(*join_keys, col("reward").alias("paid")),
        join_keys,
        "left",
    )
    paid_amount = coalesce("paid", lit(0))
    return changes.select(
        *join_keys,
        "late_lines",
        round_to_cents(paid_amount).alias("reward_settled"),
        col("reward").alias("reward_restated"),
        round_to_cents(col("reward") - paid_amount).alias("adjustment"),
    )


def find_unpaid_deliveries(
    deliveries: DataFrame, couriers: DataFrame, tariff: Tariff = COURIER_TARIFF
) -> DataFrame:
    """Return the amount owed per courier and month for deliveries that could not load before settlement.

    A delivery can be loaded only after both the delivery record and its courier record have been fetched.
    """
    courier_arrivals = couriers.select(
        col("courier_id").alias("courier_key"), col("fetched_at").alias("listed_at")
    )
    joined_df = lookup_join(deliveries, courier_arrivals, ["courier_key"]).withColumn(
        "month_start", month_start(col("delivery_ts"))
    )
    late_deliveries = joined_df.filter(
        greatest("fetched_at", "listed_at")
        > settlement_timestamp(add_months("month_start", 1))
    )
    earnings = F.sum(delivery_reward(col("rate"), col("order_sum"), tariff))
    tips = total("tip_sum")
    return late_deliveries.groupBy("courier_key", "month_start").agg(
        count("*").alias("late_deliveries"),
        round_to_cents(earnings).alias("earnings"),
        round_to_cents(tips).alias("tips"),
        round_to_cents(courier_payout(earnings, tips)).alias("amount_owed"),
    )


def settlement_late_adjustments(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """List the adjustment per restaurant and period for sales that arrived after settlement."""
    table = open_layers(spark, root).marts.table(RESTATED_SETTLEMENTS)
    return restate_settlements(
        open_views(spark, source_dir, root).closed_sales(), table
    )


def ledger_late_adjustments(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """List outstanding courier payouts for months that have already been settled."""
    views = open_views(spark, source_dir, root)
    return find_unpaid_deliveries(views.deliveries(), views.couriers())
