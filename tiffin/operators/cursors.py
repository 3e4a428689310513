"""High-water mark cursors for incremental loads."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tiffin.functions.calendar import timestamp_ntz_literal

Cursor = datetime | int

# Initial value of an id cursor, so that the first load includes id 0.
FIRST_ID_CURSOR = -1


def is_after_cursor(column: str, cursor: Cursor) -> Column:
    """Return a predicate for rows where ``column`` is strictly greater than the cursor."""
    return col(column) > (
        timestamp_ntz_literal(cursor) if isinstance(cursor, datetime) else lit(cursor)
    )


def high_water_mark(
    df: DataFrame, column: str, default: Cursor | None = None
) -> Cursor | None:
    """Return the maximum value of ``column``, or ``default`` if there is none."""
    max_value = df.agg(F.max(column)).first()[0]
    return default if max_value is None else max_value
