"""Estimate courier ratings adjusted for restaurant effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from tiffin.operators.joins import lookup_join
from tiffin.plans.views import open_views
from tiffin.session import materialize

# Pseudo-count of deliveries at the mean rating, used to shrink each effect towards zero.
PRIOR_DELIVERIES = 5


def adjust_ratings(rated_deliveries: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Return each courier's mean ``rate`` and their rating adjusted for restaurant effects.

    Ratings are modelled as global mean + restaurant effect + courier effect and fitted by backfitting. Each
    iteration fits the restaurant effects to the residuals of the courier effects, then the reverse. Fitting
    runs on pre-aggregated courier-restaurant pairs rather than individual deliveries.
    """
    pair_stats = materialize(
        rated_deliveries.groupBy("courier_id", "restaurant_key").agg(
            count("*").alias("deliveries"), F.sum("rate").alias("points")
        )
    )
    global_mean = (
        pair_stats.agg(try_divide(F.sum("points"), F.sum("deliveries"))).first()[0]
        or 0.0
    )
    residual = col("points") - col("deliveries") * (global_mean + col("effect"))
    effect = (F.sum(residual) / (F.sum("deliveries") + PRIOR_DELIVERIES)).alias(
        "effect"
    )

    with_courier_effects = pair_stats.withColumn("effect", lit(0.0))
    for _ in range(num_iterations):
        restaurant_effects = with_courier_effects.groupBy("restaurant_key").agg(effect)
        courier_effects = materialize(
            lookup_join(pair_stats, restaurant_effects, ["restaurant_key"])
            .groupBy("courier_id")
            .agg(effect)
        )
        with_courier_effects = lookup_join(pair_stats, courier_effects, ["courier_id"])

    return with_courier_effects.groupBy("courier_id").agg(
        F.sum("deliveries").alias("deliveries"),
        (F.sum("points") / F.sum("deliveries")).alias("rate_avg"),
        (global_mean + F.max("effect")).alias("adjusted_rate"),
    )


def courier_adjusted_rating(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Compute adjusted courier ratings from deliveries with a rating of 1 to 5 and a known restaurant."""
    views = open_views(spark, source_dir, root)
    order_restaurants = views.latest_orders().selectExpr(
        "object_id AS order_id", "restaurant.id AS restaurant_key"
    )
    return adjust_ratings(
        views.staged_deliveries()
        .filter("rate BETWEEN 1 AND 5")
        .join(order_restaurants.dropna(), "order_id")
    )
