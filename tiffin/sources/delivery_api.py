"""Readers for delivery API responses, landed as one JSON array file per response."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from tiffin.functions.json import parse_string_fields
from tiffin.functions.parsing import integer, numeral, time_text
from tiffin.operators.constraints import with_rejection_reason
from tiffin.operators.documents import compute_once, explode_with_position
from tiffin.sources.landed import read_files

# Mappings from feed column names to API response field names.
COURIER_FIELDS = {"courier_id": "_id", "courier_name": "name"}
DELIVERY_FIELDS = {
    "order_id": "order_id",
    "order_ts": "order_ts",
    "delivery_id": "delivery_id",
    "courier_id": "courier_id",
    "address": "address",
    "delivery_ts": "delivery_ts",
    "rate": "rate",
    "order_sum": "sum",
    "tip_sum": "tip_sum",
}


def read_responses(
    spark: SparkSession, source_dir: str, field_mapping: Mapping[str, str]
) -> DataFrame:
    """Read response files into feed rows, marking files that are not JSON arrays as rejected.

    Every field is read as a string, so an invalid element does not affect the others. Files are read in
    parallel, each by a single task. Empty files are also rejected.
    """
    files = read_files(spark, source_dir)
    element_type = ", ".join(f"{field}: string" for field in field_mapping.values())
    parsed = compute_once(
        files,
        {"elements": parse_string_fields("text", f"array<struct<{element_type}>>")},
    )

    corrupt_record = when(col("elements").isNull(), struct("file", "text"))
    responses = parsed.select(
        "fetched_at", "elements", corrupt_record.alias("unreadable")
    )
    feed_columns = [
        col("element")[field].alias(column) for column, field in field_mapping.items()
    ]
    rows = (
        explode_with_position(responses, "elements", "position", "element", outer=True)
        .filter("position IS NOT NULL OR unreadable IS NOT NULL")
        .select(*feed_columns, "fetched_at", "unreadable")
    )
    reason = when(col("unreadable").isNotNull(), "not_a_json_array")
    return with_rejection_reason(rows, reason, col("unreadable")).drop("unreadable")


def typed_deliveries(
    feed: DataFrame, read_rate: Callable[[Column], Column] = integer
) -> DataFrame:
    """Parse the feed's timestamp and numeric columns. Malformed or overflowing values become null."""
    parsers = {
        "order_ts": time_text,
        "delivery_ts": time_text,
        "rate": read_rate,
        "order_sum": numeral,
        "tip_sum": numeral,
    }
    return compute_once(
        feed, {column: parse(col(column)) for column, parse in parsers.items()}
    )
