"""Readers for the order system's document store exports: JSON Lines with ``$oid`` and ``$date`` wrappers."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    lit,
    map_filter,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StructType

from tiffin.functions.json import (
    as_json,
    json_fields,
    json_string,
    json_text,
    parse_strictly,
    parse_variant,
    quote_numbers,
    unquote_numbers,
)
from tiffin.functions.parsing import parse_iso_timestamp
from tiffin.operators.constraints import with_rejection_reason
from tiffin.operators.documents import compute_once

_ID_TYPE = "struct<`$oid`: string>"
_TIME_TYPE = "struct<`$date`: string>"


def _unwrap_id(wrapped: Column) -> Column:
    return wrapped["$oid"]


def _unwrap_time(wrapped: Column) -> Column:
    return parse_iso_timestamp(wrapped["$date"])


def _with_unwrapped_id(nested: Column) -> Column:
    return nested.withField("id", _unwrap_id(nested["id"]))


def _with_unwrapped_time(step: Column) -> Column:
    return step.withField("ts", _unwrap_time(step["ts"]))


def _unwrap_menu_item(item: Column) -> Column:
    unwrapped = struct(
        _unwrap_id(item["_id"]).alias("id"),
        item["name"].alias("name"),
        item["price"].alias("price"),
    )
    return when(item.isNotNull(), unwrapped)


class _ExportField(NamedTuple):
    """A feed column's field name and type in the export, and the function that unwraps its value."""

    name: str
    data_type: str
    unwrap: Callable[[Column], Column] = lambda value: value


_ORDER_FIELDS = {
    "object_id": _ExportField("_id", _ID_TYPE, _unwrap_id),
    "restaurant": _ExportField(
        "restaurant", f"struct<id: {_ID_TYPE}>", _with_unwrapped_id
    ),
    "order_date": _ExportField("date", _TIME_TYPE, _unwrap_time),
    "order_user": _ExportField("user", f"struct<id: {_ID_TYPE}>", _with_unwrapped_id),
    "order_items": _ExportField(
        "order_items",
        f"array<struct<id: {_ID_TYPE}, name: string, price: decimal(14,2), quantity: int>>",
        lambda items: transform(items, _with_unwrapped_id),
    ),
    "bonus_payment": _ExportField("bonus_payment", "decimal(14,2)"),
    "statuses": _ExportField(
        "statuses",
        f"array<struct<status: string, ts: {_TIME_TYPE}>>",
        lambda statuses: transform(statuses, _with_unwrapped_time),
    ),
    "final_status": _ExportField("final_status", "string"),
    "update_ts": _ExportField("update_ts", _TIME_TYPE, _unwrap_time),
}
_FIELDS = _ORDER_FIELDS | {
    "restaurant_name": _ExportField("name", "string"),
    "menu": _ExportField(
        "menu",
        f"array<struct<_id: {_ID_TYPE}, name: string, price: decimal(19,5)>>",
        lambda items: transform(items, _unwrap_menu_item),
    ),
}


def read_order_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read exported orders into the order feed schema, marking malformed lines as rejected."""
    lines = spark.read.text(source_dir).toDF("line").filter(trim("line") != "")
    parsed = compute_once(
        lines, {"order": parse_strictly("line", _exported_type(_ORDER_FIELDS))}
    )
    order = col("order")
    reason = when(order.isNull(), "broken_line").alias("reason")
    documents = parsed.select(*_unwrap_columns(order, _ORDER_FIELDS), reason, "line")
    return with_rejection_reason(documents, col("reason"), struct("line")).drop("line")


def envelopes_of_unknown_shape(
    lines: DataFrame, text: str = "doc", **times: str
) -> DataFrame:
    """Extract ``object_id`` and ``update_ts``, keeping other top-level fields as JSON in ``object_value``.

    The ID and timestamp are null if they are missing or the line is invalid JSON. Numeric literals are
    preserved verbatim. ``times`` maps additional timestamp columns to their source fields.
    """
    document = col("_document")
    extracted_columns = {"object_id": json_string(document, "$._id.$oid")}
    for column, field in {"update_ts": "update_ts", **times}.items():
        extracted_columns[column] = parse_iso_timestamp(
            json_text(document, f"$.{field}.$date")
        )
    other_fields = map_filter(
        json_fields(document), lambda name, _: ~name.isin("_id", "update_ts")
    )
    quoted = lines.withColumn("_document", quote_numbers(col(text)))
    parsed = compute_once(
        compute_once(quoted, {"_document": parse_variant("_document")}),
        extracted_columns,
    )
    payload_columns = {
        "object_value": unquote_numbers(as_json(other_fields)),
        "as_exported": lit(True),
    }
    return parsed.withColumns(payload_columns).drop("_document")


def parse_documents(envelopes: DataFrame, schema: str) -> DataFrame:
    """Add the feed columns in ``schema`` by parsing each payload, in either feed or export format."""
    feed_schema = StructType.fromDDL(schema)
    exported = array(from_json("object_value", _exported_type(feed_schema.names)))
    unwrapped = transform(
        exported, lambda document: struct(*_unwrap_columns(document, feed_schema.names))
    )[0]
    fields = when(col("as_exported"), unwrapped).otherwise(
        from_json("object_value", feed_schema)
    )
    return envelopes.select("*", inline(array(fields)))


def _exported_type(columns: Iterable[str]) -> str:
    fields = ", ".join(
        f"{_FIELDS[column].name}: {_FIELDS[column].data_type}" for column in columns
    )
    return f"struct<{fields}>"


def _unwrap_columns(document: Column, columns: Iterable[str]) -> list[Column]:
    return [
        _FIELDS[column].unwrap(document[_FIELDS[column].name]).alias(column)
        for column in columns
    ]
