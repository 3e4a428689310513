"""Parsers for bonus transactions in the loyalty outbox, whose JSON bodies list per-product payments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tiffin.functions.json import parse_string_fields
from tiffin.functions.money import parse_line_amount, line_total
from tiffin.functions.parsing import integer, time_text
from tiffin.operators.documents import compute_once, explode_with_position

TRANSACTION_EVENT_TYPE = "bonus_transaction"

# Rejection reason for a transaction whose body is malformed or has no payment list.
UNREADABLE_BODY = "unreadable_body"

_BODY_SCHEMA = """struct<
    user_id: string, order_id: string, order_date: string,
    product_payments: array<struct<
        product_id: string, product_name: string, quantity: string, price: string, product_cost: string,
        bonus_payment: string, bonus_grant: string
    >>
>"""
_AMOUNT_FIELDS = ("price", "product_cost", "bonus_payment", "bonus_grant")

# True if any amount has more than six decimal places or an exponent, so trailing digits may affect rounding.
_NEEDS_ROUNDING = """exists(
    parsed.product_payments,
    line -> concat_ws(' ', line.price, line.product_cost, line.bonus_payment, line.bonus_grant)
        RLIKE '[.][0-9]{7}|E'
)"""


def parse_transactions(events: DataFrame) -> DataFrame:
    """Return one typed row per payment, plus one row with ``fault`` and ``body`` per malformed transaction.

    There is no shuffle, so event order is preserved. Numbers may be quoted or unquoted, and an invalid
    value becomes null without affecting the other fields.
    """
    parsed = parse_string_fields("event_value", _BODY_SCHEMA, in_doubt=_NEEDS_ROUNDING)
    transactions = compute_once(
        events.filter(col("event_type") == TRANSACTION_EVENT_TYPE), {"parsed": parsed}
    )
    is_malformed = col("parsed.product_payments").isNull()
    headers = transactions.select(
        col("id").alias("event_id"),
        "event_ts",
        "parsed.*",
        when(is_malformed, UNREADABLE_BODY).alias("fault"),
        when(is_malformed, col("event_value")).alias("body"),
    ).withColumn("order_date", time_text(col("order_date")))

    raw_lines = (
        explode_with_position(
            headers, "product_payments", "line_no", "payment", outer=True
        )
        .filter("line_no IS NOT NULL OR fault IS NOT NULL")
        .select("*", "payment.*")
        .withColumn("quantity", integer(col("quantity")))
    )
    amounts = {name: parse_line_amount(col(name)) for name in _AMOUNT_FIELDS}
    amounts["total_sum"] = line_total(col("quantity"), col("price"))
    return raw_lines.withColumns(amounts).drop("payment")


def payment_lines(events: DataFrame) -> DataFrame:
    """Return the payment lines in ``events``, skipping malformed transactions."""
    return (
        parse_transactions(events).filter("line_no IS NOT NULL").drop("fault", "body")
    )
