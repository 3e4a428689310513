"""Reprocess quarantined deliveries after correcting their values or a validation rule."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    from_json,
    lit,
    map_contains_key,
    map_from_entries,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
)

from tiffin.functions.parsing import integer, numeral
from tiffin.operators.constraints import violated_rule_names, rejected
from tiffin.operators.ids import assign_row_ids
from tiffin.operators.joins import lookup_join
from tiffin.operators.merge import insert_if_absent, union_by_name
from tiffin.plans import staging
from tiffin.plans.staging import DELIVERIES
from tiffin.plans.tables import open_layers
from tiffin.session import materialize
from tiffin.sources.delivery_api import DELIVERY_FIELDS, typed_deliveries
from tiffin.sources.feeds import FEED_SCHEMAS, Feeds
from tiffin.storage import Layer


def rounded_rate(text: Column) -> Column:
    """Parse a rating leniently: accept any integer, or round a decimal between 1 and 5."""
    rating = numeral(text, "decimal(38,30)")
    return coalesce(
        integer(text), when(rating.between(1, 5), F.round(rating).cast("int"))
    )


def retry_quarantine(
    layer: Layer,
    corrections: DataFrame,
    parse_rate: Callable[[Column], Column] = integer,
) -> DataFrame:
    """Revalidate quarantined deliveries, load those for new orders, and return each with an ``outcome``.

    The outcome is ``rejected``, ``old``, ``loaded`` or ``repeated``. A single commit inserts the rows and
    removes them from quarantine. Rows that still fail keep their original record, with updated rejection
    reasons. The cursor is ignored, and existing deliveries are never modified.
    """
    table = layer.table(DELIVERIES.table)
    key = DELIVERIES.table.key
    quarantined = table.rejected().select(
        "record", from_json("record", FEED_SCHEMAS[DELIVERIES.feed]).alias("raw")
    )
    typed = typed_deliveries(
        _apply_corrections(quarantined, corrections).select("record", "raw", "raw.*"),
        parse_rate,
    )
    validated = typed.withColumns(
        {
            "reason": violated_rule_names(DELIVERIES.rules),
            "row": monotonically_increasing_id(),
        }
    )
    validated = materialize(validated)

    eligible = DELIVERIES.eligible(validated)
    new_rows = materialize(
        insert_if_absent(
            table.read_for(eligible.select(*key)), DELIVERIES.first_rows(eligible), key
        )
    )
    inserts = assign_row_ids(new_rows.drop("record"), after=table.progress.last_id)
    table.requeue(
        union_by_name([inserts, rejected(validated).select("reason", "record")])
    )

    outcome = (
        when(col("reason").isNotNull(), "rejected")
        .when(~DELIVERIES.after_start(), "old")
        .when(col("picked"), "loaded")
        .otherwise("repeated")
    )
    flagged = validated.join(
        new_rows.select("row", lit(True).alias("picked")), "row", "left"
    )
    return flagged.select(*DELIVERY_FIELDS, "fetched_at", outcome.alias("outcome"))


def requeue_rejects(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Stage deliveries, retry rejects with corrections and then lenient rating parsing, and return outcomes."""
    feeds = Feeds(spark, source_dir)
    layer = open_layers(spark, root).staging
    staging.stage(DELIVERIES, feeds[DELIVERIES.feed], layer)
    correction_results = retry_quarantine(layer, feeds["delivery_corrections"])
    lenient_results = retry_quarantine(
        layer, feeds["delivery_corrections"], rounded_rate
    )

    is_valid = col("outcome") != "rejected"
    is_loaded = col("outcome") == "loaded"
    runs = [
        correction_results.filter(is_valid).withColumn("run_no", lit(2)),
        lenient_results.withColumn("run_no", when(is_valid, 3)),
    ]
    value_columns = ("courier_id", "delivery_ts", "rate", "order_sum", "tip_sum")
    loaded_values = [when(is_loaded, col(name)).alias(name) for name in value_columns]
    return union_by_name(runs).select(
        "order_id", "fetched_at", "outcome", "run_no", *loaded_values
    )


def _apply_corrections(quarantined: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply each field's latest correction to ``raw``, using a null-safe join on the original ids."""
    changes = (
        corrections.filter(col("field_name").isin(*DELIVERY_FIELDS))
        .groupBy(struct("order_id", "delivery_id").alias("ids"), "field_name")
        .agg(max_by("new_value", "id").alias("new_value"))
        .groupBy("ids")
        .agg(
            map_from_entries(collect_list(struct("field_name", "new_value"))).alias(
                "changes"
            )
        )
    )
    joined = lookup_join(
        quarantined.withColumn("ids", struct("raw.order_id", "raw.delivery_id")),
        changes,
        ["ids"],
        "left",
    )
    corrected_fields = [
        when(map_contains_key("changes", name), col("changes")[name])
        .otherwise(col("raw")[name])
        .alias(name)
        for name in DELIVERY_FIELDS
    ]
    return joined.select(
        "record", struct(*corrected_fields, "raw.fetched_at").alias("raw")
    )
