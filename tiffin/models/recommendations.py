"""Recommend restaurants that a customer has not ordered from.

Each restaurant in a user's history scores every candidate: the transition probability to the candidate plus
a small popularity prior, weighted by that restaurant's share of the user's orders. The final score is the
maximum. Transitions are learned from all consecutive orders, without pruning. The top scores are exact, but
can only come from the top of each restaurant's ranking, so no user-restaurant cross join is needed.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    struct,
)

from tiffin.functions.calendar import timestamp_ntz_literal
from tiffin.models import DEFAULT_CUTOFF
from tiffin.operators.ids import assign_consecutive_ids
from tiffin.operators.joins import lookup_join
from tiffin.operators.merge import union_by_name, top_per_key
from tiffin.operators.running import earlier_max, running_sum
from tiffin.plans.views import open_views
from tiffin.session import materialize

# Popularity prior of the most popular restaurant. The one at rank n gets 1/n of it.
POPULARITY_WEIGHT = 0.1


def compute_transition_probabilities(
    orders: DataFrame, user_stats: DataFrame
) -> DataFrame:
    """Estimate the probability (``chance``) that ``suggestion`` directly precedes or follows ``restaurant_key``.

    Transitions are down-weighted by the number of restaurants the user has ``tried``, to dampen shared accounts.
    """
    sort_cols = ("order_date", "object_id")
    with_previous = earlier_max(
        orders, ["user_key"], sort_cols, struct(*sort_cols, "restaurant_key"), "before"
    )
    pairs = with_previous.selectExpr(
        "user_key", "before.restaurant_key AS old", "restaurant_key AS new"
    )
    transitions = lookup_join(
        pairs.filter("old <> new"), user_stats, ["user_key"]
    ).selectExpr(
        "stack(2, old, new, new, old) AS (restaurant_key, suggestion)",
        "1 / tried AS weight",
    )
    edges = materialize(
        transitions.groupBy("restaurant_key", "suggestion").agg(
            F.sum("weight").alias("weight")
        )
    )
    outflows = edges.groupBy("restaurant_key").agg(
        (F.sum("weight") + 1).alias("outflow")
    )
    return lookup_join(edges, outflows, ["restaurant_key"]).selectExpr(
        "restaurant_key", "suggestion", "weight / outflow AS chance"
    )


def suggest_restaurants(orders: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` highest-scoring untried restaurants for each user in ``orders``."""
    orders = materialize(
        orders.select(
            "user_key",
            col("restaurant.id").alias("restaurant_key"),
            "order_date",
            "object_id",
        )
    )
    visits = materialize(
        orders.groupBy("user_key", "restaurant_key").agg(F.count("*").alias("visits"))
    )
    user_stats = visits.groupBy("user_key").agg(
        F.count("*").alias("tried"),
        F.sum("visits").alias("all_visits"),
        F.max("visits").alias("most_visits"),
    )
    by_popularity = (
        visits.groupBy("restaurant_key")
        .count()
        .orderBy(desc("count"), "restaurant_key")
    )
    ranking = assign_consecutive_ids(by_popularity, after=0).select(
        "restaurant_key", col("id").alias("rank")
    )
    history = materialize(
        lookup_join(
            lookup_join(visits, user_stats, ["user_key"]), ranking, ["restaurant_key"]
        )
    )

    ranked_suggestions = ranking.withColumnRenamed("restaurant_key", "suggestion")
    transitions = lookup_join(
        compute_transition_probabilities(orders, user_stats),
        ranked_suggestions,
        ["suggestion"],
    )
    candidates = union_by_name(
        [
            _get_transition_candidates(history, transitions, count),
            _get_popularity_candidates(history, count),
        ]
    )
    untried = (
        candidates.groupBy("user_key", "rank")
        .agg(F.max("pull").alias("score"), count_if("is_tried").alias("is_tried"))
        .filter("is_tried = 0")
    )
    top_candidates = top_per_key(untried, ["user_key"], [desc("score"), "rank"], count)
    # Ranks past the end of the popularity ranking score lowest, so dropping them leaves no gaps in `place`.
    return lookup_join(top_candidates, ranking, ["rank"]).select(
        "user_key", "place", "restaurant_key", "score"
    )


def _get_transition_candidates(
    history: DataFrame, transitions: DataFrame, count: int
) -> DataFrame:
    """Score each restaurant's top ``tried + count`` transitions, which include a user's best ``count`` untried."""
    scores = transitions.select(
        "restaurant_key",
        "rank",
        (col("chance") + POPULARITY_WEIGHT / col("rank")).alias("pull"),
    )
    ranked = materialize(
        running_sum(
            materialize(scores),
            ["restaurant_key"],
            [desc("pull"), "rank"],
            lit(1),
            "turn",
        )
    )
    transition_counts = ranked.groupBy("restaurant_key").agg(
        F.count("*").alias("moves")
    )
    candidate_keys = lookup_join(
        history, transition_counts, ["restaurant_key"]
    ).selectExpr(
        "user_key",
        "restaurant_key",
        "visits / all_visits AS share",
        f"explode(sequence(1, least(moves, tried + {count}))) AS turn",
    )
    return lookup_join(candidate_keys, ranked, ["restaurant_key", "turn"]).selectExpr(
        "user_key", "rank", "share * pull AS pull"
    )


def _get_popularity_candidates(history: DataFrame, count: int) -> DataFrame:
    """Score candidates on popularity alone. Without a transition, only the most popular untried ones qualify.

    Each of those is within ``count`` ranks of the top, or at most ``count`` ranks below a tried restaurant.
    """
    candidate_ranks = concat(
        sequence(lit(1), lit(count)), sequence("rank", col("rank") + count)
    )
    return history.select("*", explode(candidate_ranks).alias("near")).select(
        "user_key",
        col("near").alias("rank"),
        (
            col("most_visits") / col("all_visits") * (POPULARITY_WEIGHT / col("near"))
        ).alias("pull"),
        (col("near") == col("rank")).alias("is_tried"),
    )


def recommend_restaurants(
    spark: SparkSession,
    source_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    count: int = 5,
) -> DataFrame:
    """Train on the closed orders before ``cutoff`` and recommend new restaurants to each customer."""
    orders = open_views(spark, source_dir).customer_orders()
    train_df = orders.filter(
        col("restaurant.id").isNotNull()
        & (col("order_date") < timestamp_ntz_literal(cutoff))
    )
    return suggest_restaurants(train_df, count)
