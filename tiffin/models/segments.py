"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    to_date,
)

from tiffin.functions.money import round_to_cents, items_total
from tiffin.plans.views import open_views
from tiffin.session import materialize

_MEASURES = ("recency_days", "order_count", "spend")


def segment_customers(
    customer_orders: DataFrame, segments: int, seed: int = 1
) -> DataFrame:
    """Cluster users with k-means on standardised log RFM features. Segment 0 has the lowest spend."""
    user_stats = materialize(
        customer_orders.groupBy("user_key").agg(
            F.max(to_date("order_date")).alias("last_order"),
            count("*").alias("order_count"),
            round_to_cents(
                greatest(F.sum(items_total(col("order_items"))), lit(0))
            ).alias("spend"),
        )
    )
    latest_date = user_stats.agg(F.max("last_order")).first()[0]
    recency = datediff(lit(latest_date).cast("date"), "last_order")
    profiles = user_stats.withColumn("recency_days", recency).select(
        "user_key", *_MEASURES
    )
    if latest_date is None:
        return profiles.withColumn("segment", lit(0))

    log_features = [log1p(name) for name in _MEASURES]
    moments = profiles.agg(
        *[array(avg(value), stddev_pop(value)) for value in log_features]
    ).first()
    standardised = [
        (value - mean) / stddev if stddev else lit(0.0)
        for value, (mean, stddev) in zip(log_features, moments)
    ]
    features_df = profiles.withColumn("features", array_to_vector(array(*standardised)))

    model = KMeans(k=segments, seed=seed, maxIter=40, tol=0.01, solver="row").fit(
        features_df
    )
    centroid_spends = [
        centroid[_MEASURES.index("spend")] for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spends)), key=centroid_spends.__getitem__
    )
    segment = array_position(lit(clusters_by_spend), col("prediction")) - 1
    return model.transform(features_df).select(
        *profiles.columns, segment.cast("int").alias("segment")
    )


def customer_segments(
    spark: SparkSession, source_dir: str, segments: int = 5
) -> DataFrame:
    """Group the customers with closed orders into segments."""
    return segment_customers(open_views(spark, source_dir).customer_orders(), segments)
