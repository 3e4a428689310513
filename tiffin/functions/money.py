"""Fees and payouts in exact decimal arithmetic.

The formulas return unrounded amounts so that callers can round once, at the end, with `round_to_cents`.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, count, lit, when

from tiffin.functions.parsing import is_numeral, numeral

# The platform's share of each order, and the courier's share of earnings and tips.
PROCESSING_FEE_RATE = Decimal("0.25")
COURIER_PAYOUT_RATE = Decimal("0.95")

# The maximum value of a decimal(14,2) column.
MAX_AMOUNT = Decimal("999999999999.99")


def round_to_cents(amount: Column) -> Column:
    """Round half away from zero to two decimal places, in a type wide enough for any total."""
    return amount.cast("decimal(38,2)")


def total(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0))


def processing_fee(sales: Column) -> Column:
    """Compute the platform's fee on ``sales``."""
    return sales * lit(PROCESSING_FEE_RATE)


def restaurant_reward(sales: Column, bonus_payments: Column) -> Column:
    """Compute the restaurant payout: sales minus loyalty point payments and the processing fee."""
    return sales - bonus_payments - processing_fee(sales)


def courier_payout(earnings: Column, tips: Column) -> Column:
    """Compute the net courier payout. The deduction also applies to tips."""
    return (earnings + tips) * lit(COURIER_PAYOUT_RATE)


def exact_mean(amount: Column) -> Column:
    """Compute the mean of values with up to two decimal places, as a decimal that can be rounded safely."""
    return F.sum(amount.cast("decimal(12,2)")) / count(amount)


def items_total(items: Column) -> Column:
    """Sum price times quantity over the items where both are non-null. Return 0 if there are none."""
    zero = round_to_cents(lit(0))
    items_sum = aggregate(
        items, zero, lambda acc, item: acc + coalesce(item.price * item.quantity, zero)
    )
    return coalesce(items_sum, zero)


def parse_line_amount(text: Column) -> Column:
    """Parse a payment line amount as decimal(14,6), or null on overflow, then round to two decimal places."""
    return numeral(text).cast("decimal(14,2)")


def line_total(quantity: Column, price_text: Column) -> Column:
    """Multiply quantity by the unrounded price, then round in the same two steps as `parse_line_amount`."""
    unrounded_total = quantity * numeral(price_text, "decimal(27,19)")
    is_zero_total = (quantity == 0) & is_numeral(price_text)
    return (
        when(is_zero_total, 0)
        .otherwise(unrounded_total.try_cast("decimal(14,6)"))
        .cast("decimal(14,2)")
    )
