"""Predict delivery duration and cancellation risk at the time an order is placed.

Restaurant, user and courier ids have too many distinct values for one-hot encoding. They are target-encoded
from the training rows instead, and a small regression model is fitted on the encoded features.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    hour,
    least,
    lit,
    log,
    log1p,
    when,
)

from tiffin.functions.calendar import in_calendar_range, timestamp_ntz_literal
from tiffin.functions.money import items_total
from tiffin.models import DEFAULT_CUTOFF
from tiffin.operators.joins import lookup_join
from tiffin.plans.tables import CANCELLED, CLOSED
from tiffin.plans.views import MAX_DELIVERY_DURATION, open_views
from tiffin.session import materialize

_RIDGE_PENALTY = 1e-3

# Individual night hours have too few orders to target-encode, so a night indicator is added as well.
_DAYTIME_HOURS = (6, 21)


def target_encode(
    df: DataFrame, categorical_cols: Sequence[str], mean: float, prior: float
) -> DataFrame:
    """Replace each category with the average deviation of ``label`` from ``mean`` in its ``training`` rows.

    Encodings are smoothed with a pseudo-count of ``prior`` rows at the mean, so rare or unseen categories
    encode to about 0. Training rows use leave-one-out encoding to avoid target leakage.
    """
    residual = when(col("training"), col("label") - mean)
    encoding = (col("_sum") - coalesce(residual, lit(0))) / (
        col("_count") - col("training").cast("int") + prior
    )
    encoded_df = df
    for col_name in categorical_cols:
        category_stats = (
            df.filter("training")
            .groupBy(col_name)
            .agg(F.sum(residual).alias("_sum"), count("*").alias("_count"))
        )
        encoded_df = lookup_join(encoded_df, category_stats, [col_name], "left")
        encoded_df = encoded_df.withColumn(col_name, coalesce(encoding, lit(0.0))).drop(
            "_sum", "_count"
        )
    return encoded_df


def fit_and_predict(
    df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    prior: float,
    *,
    binary: bool
) -> DataFrame:
    """Fit a model of ``label`` on the ``training`` rows and return the other rows with a ``prediction``.

    For a ``binary`` label the prediction is a probability. The result is empty if there are no training rows.
    """
    df = materialize(df)
    mean, min_label, max_label = (
        df.filter("training").agg(avg("label"), F.min("label"), F.max("label")).first()
    )
    if min_label == max_label:
        constant_predictions = df.filter("NOT training").withColumn(
            "prediction", lit(mean).cast("double")
        )
        return constant_predictions.filter("prediction IS NOT NULL")

    encoded_df = materialize(target_encode(df, categorical_cols, mean, prior))
    feature_cols = [*categorical_cols, *numeric_cols]
    train_df = encoded_df.filter("training").select(
        "label", array_to_vector(array(*feature_cols)).alias("features")
    )
    estimator = (
        LogisticRegression(tol=1e-4) if binary else LinearRegression(solver="normal")
    )
    model = estimator.setRegParam(_RIDGE_PENALTY).fit(train_df)

    terms = [
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients.toArray())
    ]
    score = sum(terms, lit(model.intercept))
    return encoded_df.filter("NOT training").withColumn(
        "prediction", 1 / (1 + exp(-score)) if binary else score
    )


def estimate_minutes(
    timed_deliveries: DataFrame, order_versions: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the delivery duration of orders placed at or after ``cutoff``.

    The label is log-transformed so that a few very late deliveries do not inflate all predictions.
    """
    # Resolve conflicting versions by max value, since update times are not known at prediction time.
    order_features = order_versions.groupBy(col("object_id").alias("order_id")).agg(
        F.max("restaurant.id").alias("restaurant"),
        F.max("order_user.id").alias("user"),
        F.max(array_size("order_items")).alias("items"),
    )
    features_df = timed_deliveries.join(order_features, "order_id", "left").select(
        "order_id",
        "minutes",
        log("minutes").alias("label"),
        (col("order_ts") < timestamp_ntz_literal(cutoff)).alias("training"),
        "restaurant",
        "user",
        "courier_id",
        hour("order_ts").alias("hour"),
        _log_scale(col("items")).alias("items"),
        _log_scale(col("order_sum")).alias("order_sum"),
        col("items").isNull().cast("double").alias("no_items"),
        col("order_sum").isNull().cast("double").alias("no_sum"),
    )
    categorical_cols = ["restaurant", "user", "courier_id", "hour"]
    numeric_cols = ["items", "order_sum", "no_items", "no_sum"]
    predictions = fit_and_predict(
        features_df, categorical_cols, numeric_cols, prior=5, binary=False
    )
    clipped_minutes = greatest(
        least(exp("prediction"), lit(MAX_DELIVERY_DURATION.total_seconds() / 60)),
        lit(1 / 60),
    )
    return predictions.select(
        "order_id",
        col("minutes").alias("actual_minutes"),
        clipped_minutes.alias("predicted_minutes"),
    )


def predict_cancellation_risk(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Score closed or cancelled orders placed at or after ``cutoff``, using features known at order time."""
    finished_orders = orders.filter(
        col("final_status").isin(CLOSED, CANCELLED)
        & in_calendar_range(col("order_date"))
    )
    features_df = finished_orders.select(
        col("object_id").alias("order_key"),
        (col("final_status") == CANCELLED).cast("double").alias("label"),
        (col("order_date") < timestamp_ntz_literal(cutoff)).alias("training"),
        col("restaurant.id").alias("restaurant"),
        col("order_user.id").alias("user"),
        hour("order_date").alias("hour"),
        _log_scale(array_size("order_items")).alias("items"),
        _log_scale(items_total(col("order_items"))).alias("amount"),
        (~hour("order_date").between(*_DAYTIME_HOURS)).cast("double").alias("night"),
    )
    categorical_cols = ["restaurant", "user", "hour"]
    numeric_cols = ["items", "amount", "night"]
    predictions = fit_and_predict(
        features_df, categorical_cols, numeric_cols, prior=50, binary=True
    )
    return predictions.selectExpr(
        "order_key", "label = 1 AS cancelled", "prediction AS probability"
    )


def predict_delivery_minutes(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a delivery duration model on orders before ``cutoff`` and score the remaining orders."""
    views = open_views(spark, source_dir, root)
    return estimate_minutes(views.timed_deliveries(), views.feeds["order_docs"], cutoff)


def predict_order_cancellation(
    spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train a cancellation model on orders before ``cutoff`` and score the remaining orders."""
    return predict_cancellation_risk(
        open_views(spark, source_dir).latest_orders(), cutoff
    )


def _log_scale(amount: Column) -> Column:
    """Apply ``log1p``, treating null and negative values as 0."""
    return log1p(greatest(amount, lit(0)))
