"""Strict parsers for timestamps and numbers that arrive as strings in the feeds.

Spark's casts are lenient: they accept a bare year as a timestamp and non-ASCII digits in a number.
Each parser validates the format first and returns null for malformed or out-of-range input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when

_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_OF_DAY = r"\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
_MANTISSA = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"

_TIME_TEXT = rf"^{_DATE} {_TIME_OF_DAY}\z"
_ISO_TIME = rf"^{_DATE}T{_TIME_OF_DAY}Z\z"
_INTEGER = r"^ *[+-]?\d+ *\z"
_NUMERAL = rf"^ *{_MANTISSA}(?:[eE][+-]?\d+)? *\z"
_BOUNDED_EXPONENT_NUMERAL = rf"^ *{_MANTISSA}(?:[eE][+-]?[0-2]?\d)? *\z"


def time_text(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with optional fractional seconds of up to six digits."""
    return when(text.rlike(_TIME_TEXT), text.try_cast("timestamp_ntz"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse the document export format: ``yyyy-MM-ddTHH:mm:ss``, optional fractional seconds, then ``Z``."""
    return when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))


def integer(text: Column) -> Column:
    """Parse a 32-bit integer with no fractional part or exponent."""
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def is_numeral(text: Column) -> Column:
    """Return whether the string is a well-formed decimal number, regardless of magnitude."""
    return text.rlike(_NUMERAL)


def numeral(text: Column, decimal_type: str = "decimal(14,6)") -> Column:
    """Parse a decimal number, rounding half away from zero.

    Values with extreme exponents are cast to double first, since expanding ``1e-99999999`` would stall the task.
    """
    return when(
        text.rlike(_BOUNDED_EXPONENT_NUMERAL), text.try_cast(decimal_type)
    ).when(is_numeral(text), text.try_cast("double").try_cast(decimal_type))
