"""Test models against brute-force implementations, or against simple baselines on held-out data."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    courier,
    run_sql_definition,
    delivery,
    feed,
    order,
    values,
    write_feeds,
)
from tiffin.functions.calendar import timestamp_ntz_literal
from tiffin.models import (
    DEFAULT_CUTOFF,
    anomalies,
    forecast,
    predictions,
    ratings,
    recommendations,
    segments,
)
from tiffin.plans.views import open_views

MODELS = [
    ratings.courier_adjusted_rating,
    predictions.predict_delivery_minutes,
    predictions.predict_order_cancellation,
    forecast.forecast_restaurant_orders,
    recommendations.recommend_restaurants,
    segments.customer_segments,
    anomalies.payout_anomaly_scores,
]


def get_orders_with_restaurant(source_dir: str, name: str) -> pd.DataFrame:
    orders = (
        run_sql_definition(source_dir, name)
        .flatten()
        .to_pandas()
        .rename(columns={"restaurant.id": "restaurant_key"})
    )
    return orders.dropna(subset="restaurant_key")


@pytest.mark.parametrize("model", MODELS)
def test_models_return_no_rows_for_empty_input_and_finite_values_for_messy_input(
    spark, empty_feeds, messy_feeds, model
):
    assert model(spark, empty_feeds).isEmpty()
    result = model(spark, messy_feeds).toArrow().to_pandas()
    assert len(result) and result.notna().all(axis=None)
    assert np.isfinite(result.select_dtypes("number")).all(axis=None)


def test_adjusted_ratings_match_ten_iterations_of_pandas_reference(spark, messy_feeds):
    deliveries = (
        run_sql_definition(messy_feeds, "stg_deliveries")
        .to_pandas()
        .query("1 <= rate <= 5")
    )
    rated_orders = deliveries.merge(
        get_orders_with_restaurant(messy_feeds, "latest_orders"),
        left_on="order_id",
        right_on="object_id",
    )
    effect = 0
    for group_key in ["restaurant_key", "courier_id"] * 10:
        residuals = (rated_orders.rate - rated_orders.rate.mean() - effect).groupby(
            rated_orders[group_key]
        )
        effect = residuals.transform("sum") / (residuals.transform("size") + 5)
    expected = (
        rated_orders.assign(adjusted=rated_orders.rate.mean() + effect)
        .groupby("courier_id")
        .agg({"rate": ["size", "mean"], "adjusted": "first"})
    )
    result = (
        ratings.courier_adjusted_rating(spark, messy_feeds)
        .toPandas()
        .set_index("courier_id")
        .sort_index()
    )
    assert list(result.index) == list(expected.index)
    np.testing.assert_allclose(result, expected, rtol=1e-9)


def test_delivery_predictions_outperform_training_median(spark, medium_feeds):
    deliveries = run_sql_definition(medium_feeds, "timed_deliveries").to_pandas()
    train_mask = deliveries.order_ts < DEFAULT_CUTOFF
    result = predictions.predict_delivery_minutes(spark, medium_feeds).toPandas()
    assert sorted(result.order_id) == sorted(deliveries[~train_mask].order_id)
    baseline_mae = (
        (result.actual_minutes - deliveries[train_mask].minutes.median()).abs().mean()
    )
    assert (
        result.actual_minutes - result.predicted_minutes
    ).abs().mean() < 0.85 * baseline_mae


def test_cancelled_orders_score_higher(spark, medium_feeds):
    result = predictions.predict_order_cancellation(spark, medium_feeds).toPandas()
    cancelled_scores = result.probability[result.cancelled].to_numpy()
    closed_scores = result.probability[~result.cancelled].to_numpy()
    assert result.probability.between(0, 1).all()
    assert (cancelled_scores[:, None] > closed_scores).mean() > 0.6


def test_holdout_labels_do_not_leak_into_cancellation_scores(spark, small_feeds):
    orders_df = (
        open_views(spark, small_feeds)
        .latest_orders()
        .where("final_status IN ('CLOSED', 'CANCELLED')")
    )
    is_holdout = col("order_date") >= timestamp_ntz_literal(DEFAULT_CUTOFF)
    relabelled_df = orders_df.withColumn(
        "final_status", when(is_holdout, "CANCELLED").otherwise(col("final_status"))
    )
    original_scores, relabelled_scores = (
        dict(
            values(
                predictions.predict_cancellation_risk(df, DEFAULT_CUTOFF),
                "order_key",
                "probability",
            )
        )
        for df in (orders_df, relabelled_df)
    )
    assert original_scores and original_scores == pytest.approx(relabelled_scores)


def test_single_class_training_set_predicts_that_class(spark):
    orders_df = feed(
        spark, "order_docs", [order("old"), order("new", "2024-03-02", restaurant=None)]
    )
    assert values(predictions.predict_cancellation_risk(orders_df, DEFAULT_CUTOFF)) == [
        ("new", False, 0.0)
    ]
    assert (
        values(
            predictions.predict_cancellation_risk(
                orders_df.where("object_id = 'new'"), DEFAULT_CUTOFF
            )
        )
        == []
    )


def test_market_forecast_extrapolates_trend_and_weekly_seasonality():
    def simulate_order_count(day: int) -> float:
        return 1e6 * 1.05 ** (day // 7) * (2 if day % 7 == 1 else 1)

    predicted = forecast.forecast_market_orders(
        {day: simulate_order_count(day) for day in range(-200, 0)}
    )
    assert predicted == pytest.approx(
        [simulate_order_count(day) for day in range(28)], rel=1e-3
    )


def test_forecasts_outperform_seasonal_naive_baseline(spark, medium_feeds):
    orders = get_orders_with_restaurant(medium_feeds, "latest_orders").dropna(
        subset="order_date"
    )
    counts = (
        orders.groupby(["restaurant_key", orders.order_date.dt.date]).size().to_dict()
    )
    first_day = DEFAULT_CUTOFF.date()
    active_restaurants = {
        key for key, day in counts if first_day - timedelta(days=28) <= day < first_day
    }
    rows = forecast.forecast_restaurant_orders(spark, medium_feeds).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (key, first_day + timedelta(days=n))
        for key in active_restaurants
        for n in range(28)
    )

    model_sse = baseline_sse = 0
    for key, day, actual, predicted in rows:
        assert actual == counts.get((key, day), 0) and predicted >= 0
        model_sse += (actual - predicted) ** 2
        same_weekday = first_day + timedelta(days=(day - first_day).days % 7 - 7)
        baseline_sse += (actual - counts.get((key, same_weekday), 0)) ** 2
    assert model_sse < 0.8 * baseline_sse


@pytest.mark.parametrize(
    ("feeds", "must_beat_popularity"), [("medium_feeds", True), ("messy_feeds", False)]
)
def test_recommendations_are_unseen_complete_and_ranked(
    request, spark, feeds, must_beat_popularity
):
    source_dir = request.getfixturevalue(feeds)
    orders = get_orders_with_restaurant(source_dir, "customer_orders")
    train_df = orders[orders.order_date < DEFAULT_CUTOFF]
    holdout_df = orders[orders.order_date >= DEFAULT_CUTOFF]
    train_visits, holdout_visits = (
        df.groupby("user_key").restaurant_key.agg(set).to_dict()
        for df in (train_df, holdout_df)
    )
    popularity_ranking = (
        train_df.groupby("restaurant_key")
        .user_key.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )

    recs_by_user = defaultdict(list)
    for user, *recommendation in values(
        recommendations.recommend_restaurants(spark, source_dir)
    ):
        recs_by_user[user].append(recommendation)
    hits = baseline_hits = 0
    for user, seen_keys in train_visits.items():
        baseline_keys = [key for key in popularity_ranking if key not in seen_keys][:5]
        ranks, keys, scores = (
            [entry[column] for entry in recs_by_user[user]] for column in range(3)
        )
        assert ranks == list(range(1, len(baseline_keys) + 1)) and scores == sorted(
            scores, reverse=True
        )
        assert len(set(keys) & set(popularity_ranking) - seen_keys) == len(
            baseline_keys
        )
        hits += bool(holdout_visits.get(user, set()) & set(keys))
        baseline_hits += bool(holdout_visits.get(user, set()) & set(baseline_keys))
    assert hits > 1.5 * baseline_hits or not must_beat_popularity


def test_recommendation_scores_match_brute_force_over_all_transitions(spark):
    rng = random.Random(1)
    # The chain restaurant has far more than 50 neighbours, so each of its transitions has low probability.
    histories = {
        f"u{index}": [rng.choice(["chain", f"r{rng.randrange(150)}"]) for _ in range(4)]
        for index in range(200)
    }
    histories["guest"] = [f"r{rng.randrange(150)}" for _ in range(28)]
    transitions = defaultdict(Counter)
    for history in histories.values():
        for src, dst in pairwise(history):
            if src != dst:
                transitions[src][dst] = transitions[dst][src] = transitions[src][
                    dst
                ] + 1 / len(set(history))
    customer_counts = Counter(
        key for history in histories.values() for key in set(history)
    )
    popularity_ranking = sorted(
        customer_counts, key=lambda key: (-customer_counts[key], key)
    )

    def score_candidate(history: list[str], rank: int, dst: str) -> float:
        bonus = recommendations.POPULARITY_WEIGHT / rank
        affinities = [
            history.count(src)
            * (transitions[src][dst] / (transitions[src].total() + 1) + bonus)
            for src in history
        ]
        return max(affinities) / len(history)

    rows = [
        order(
            f"{user}-{day}",
            f"2024-01-{day:02}",
            restaurant={"id": key},
            order_user={"id": user},
        )
        for user, history in histories.items()
        for day, key in enumerate(history, start=1)
    ]
    orders_df = feed(spark, "order_docs", rows).withColumn(
        "user_key", col("order_user.id")
    )
    actual = values(
        recommendations.suggest_restaurants(orders_df, 5), "user_key", "place", "score"
    )
    expected = []
    for _, history in sorted(histories.items()):
        scores = [
            score_candidate(history, rank, key)
            for rank, key in enumerate(popularity_ranking, start=1)
            if key not in history
        ]
        expected += sorted(scores, reverse=True)[:5]
    assert [row[2] for row in actual] == pytest.approx(expected)


def test_segments_have_low_inertia_and_are_ordered_by_spend(spark, medium_feeds):
    orders = run_sql_definition(medium_feeds, "customer_orders").to_pandas()
    orders_by_user = orders.groupby("user_key")
    result = (
        segments.customer_segments(spark, medium_feeds)
        .toPandas()
        .set_index("user_key")
        .sort_index()
    )
    assert list(result.order_count) == list(orders_by_user.size())
    assert list(result.spend) == [
        max(spend, 0) for spend in orders_by_user.items_total.sum()
    ]
    assert list(result.recency_days) == [
        (orders.order_date.max().date() - last_order_ts.date()).days
        for last_order_ts in orders_by_user.order_date.max()
    ]

    features = np.log1p(result.drop(columns="segment").astype(float))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(result.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        list(centroids.index) == list(range(5))
        and centroids.spend.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.97
    assert (
        squared_distances[range(len(result)), result.segment].sum()
        <= 0.35 * (features**2).to_numpy().sum()
    )


def test_identical_customers_share_a_segment(spark, tmp_path):
    source_dir = write_feeds(
        tmp_path, order_docs=[order(key, order_user={"id": key}) for key in "ab"]
    )
    assert values(segments.customer_segments(spark, source_dir), "segment") == [0, 0]


def test_injected_anomalies_rank_first_for_review(spark, tmp_path):
    courier_profiles = {
        f"c{index}": {"order_sum": str(900 + 5 * index), "tip_sum": str(index)}
        for index in range(40)
    }
    courier_profiles |= {
        "tipped": {"tip_sum": "900"},
        "inflated": {"order_sum": "900000"},
    }
    deliveries = [
        delivery(f"{key}-{n}", courier_id=key, **profile)
        for key, profile in courier_profiles.items()
        for n in range(4)
    ]
    source_dir = write_feeds(
        tmp_path, delivery_feed=deliveries, courier_feed=map(courier, courier_profiles)
    )
    ranked_rows = values(
        anomalies.payout_anomaly_scores(spark, source_dir),
        "review_rank",
        "payee_key",
        "main_signal",
        "month_start",
    )
    assert ranked_rows[:2] == [
        (1, "inflated", "mean_order", date(2024, 1, 1)),
        (2, "tipped", "tip_share", date(2024, 1, 1)),
    ]
    assert len(ranked_rows) == len(courier_profiles)
