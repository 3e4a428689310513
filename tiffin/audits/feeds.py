"""Profile the raw feeds for schema drift, late records skipped by cursors, and key skew."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tiffin.functions.calendar import INITIAL_CURSOR, timestamp_ntz_literal
from tiffin.functions.json import json_fields, json_kind, parse_variant
from tiffin.functions.parsing import time_text
from tiffin.operators.documents import compute_once
from tiffin.operators.joins import lookup_join
from tiffin.operators.merge import union_by_name
from tiffin.operators.running import earlier_max
from tiffin.session import materialize, repartition_small_scan
from tiffin.sources.feeds import Feeds

# This many counters keeps the frequency sketch's error below 0.1% of the total count.
_SKETCH_COUNTERS = 4096

# Midpoint between 1% frequency (must be reported) and 0.5% (anything lower must not be reported).
_HEAVY_HITTER_THRESHOLD = 0.0075


def profile_json_fields(events: DataFrame) -> DataFrame:
    """Count top-level payload fields by event type and JSON type, with first and last seen timestamps.

    A payload that is not a JSON object is counted once, with type ``invalid`` and an empty field name.
    """
    parsed_events = compute_once(
        events, {"fields": json_fields(parse_variant("event_value"))}
    )
    fields = parsed_events.withColumn("invalid", col("fields").isNull()).select(
        "event_type",
        "event_ts",
        "invalid",
        explode_outer("fields").alias("name", "value"),
    )
    json_type = when(col("invalid"), "invalid").otherwise(json_kind(col("value")))
    return (
        fields.filter("invalid OR name IS NOT NULL")
        .groupBy(
            "event_type",
            coalesce("name", lit("")).alias("field_name"),
            json_type.alias("json_kind"),
        )
        .agg(
            count("*").alias("event_count"),
            F.min("event_ts").alias("first_seen"),
            F.max("event_ts").alias("last_seen"),
        )
    )


def get_cursors_at_first_fetch(fetched_records: DataFrame) -> DataFrame:
    """Return each record with its feed's ``cursor`` value at the time it was first fetched.

    Records are deduplicated by ``feed``, ``key`` and ``ts``. The cursor is the maximum timestamp returned
    by earlier polls.
    """
    arrivals = (
        fetched_records.dropna()
        .groupBy("feed", "key", "ts")
        .agg(F.min("fetched_at").alias("arrival"))
    )
    records = materialize(arrivals.drop("key"))
    polls = records.groupBy("feed", "arrival").agg(F.max("ts").alias("newest"))
    polls = earlier_max(polls, ["feed"], ["arrival"], col("newest"), "cursor")
    cursors = polls.select(
        "feed",
        "arrival",
        greatest("cursor", timestamp_ntz_literal(INITIAL_CURSOR)).alias("cursor"),
    )
    return lookup_join(records, cursors, ["feed", "arrival"])


def find_heavy_hitters(occurrences: DataFrame) -> DataFrame:
    """Return each ``key_value`` that makes up at least 1% of its ``kind``, with an estimated count.

    Runs in a single pass and shuffles only one fixed-size sketch per kind and partition.
    """
    top_k = expr(
        f"approx_top_k(key_value, {int(2 / _HEAVY_HITTER_THRESHOLD)}, {_SKETCH_COUNTERS})"
    )
    top_k_by_kind = (
        occurrences.dropna()
        .groupBy("kind")
        .agg(top_k.alias("top"), count("*").alias("total_count"))
    )
    return top_k_by_kind.select(
        "kind", inline("top").alias("key_value", "estimated_count"), "total_count"
    ).filter(col("estimated_count") >= col("total_count") * _HEAVY_HITTER_THRESHOLD)


def payload_field_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the fields and types in outbox payloads to detect schema drift before it breaks a load."""
    return profile_json_fields(
        repartition_small_scan(Feeds(spark, source_dir)["bonus_outbox"], "id")
    )


def cursor_loss_audit(
    spark: SparkSession, source_dir: str, lookback_days: Sequence[int] = (0, 1, 7, 30)
) -> DataFrame:
    """Count the late-arriving records that a strict timestamp cursor would skip, per lookback window."""
    feeds = Feeds(spark, source_dir)
    audited_feeds = {
        "order_docs": ("object_id", col("update_ts")),
        "restaurant_docs": ("object_id", col("update_ts")),
        "delivery_feed": ("order_id", time_text(col("order_ts"))),
    }
    records = get_cursors_at_first_fetch(
        union_by_name(
            feeds[name].select(
                lit(name).alias("feed"),
                col(key).alias("key"),
                ts.alias("ts"),
                "fetched_at",
            )
            for name, (key, ts) in audited_feeds.items()
        )
    )
    loss_metrics = [
        struct(
            lit(days).alias("lookback_days"),
            count("ts").alias("record_count"),
            count_if(col("ts") <= col("cursor") - lit(timedelta(days=days))).alias(
                "lost_count"
            ),
        )
        for days in lookback_days
    ]
    # Add a placeholder row per feed so that empty feeds appear in the report. Its null ts is not counted.
    placeholders = spark.range(1, numPartitions=1).select(
        explode(lit(list(audited_feeds))).alias("feed")
    )
    losses_by_feed = (
        union_by_name([records, placeholders])
        .groupBy("feed")
        .agg(array(*loss_metrics).alias("losses"))
    )
    return losses_by_feed.select("feed", inline("losses"))


def approx_heavy_hitters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the most frequent restaurant, user, product and courier keys in the raw feeds."""
    feeds = Feeds(spark, source_dir)
    orders = feeds["order_docs"]
    keys_by_kind = {
        "restaurant": orders.select("restaurant.id"),
        "user": orders.select("order_user.id"),
        "product": orders.select(explode("order_items.id")),
        "courier": feeds["delivery_feed"].select("courier_id"),
    }
    return find_heavy_hitters(
        union_by_name(
            df.toDF("key_value").withColumn("kind", lit(kind))
            for kind, df in keys_by_kind.items()
        )
    )
