"""Calendar arithmetic on ``timestamp_ntz`` columns.

``date_trunc`` and ``date_format`` convert through the session time zone and shift values at DST transitions,
so this module avoids them.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    day,
    dayofmonth,
    hour,
    lit,
    make_dt_interval,
    make_timestamp_ntz,
    minute,
    second,
    substring,
    trunc,
    when,
    year,
)

# Initial value of timestamp cursors, end date of open-ended versions, and the calendar's year range.
INITIAL_CURSOR = datetime(2022, 1, 1)
OPEN_END = datetime(2099, 12, 31)
FIRST_YEAR = 2022
LAST_YEAR = 2499

# Payees are settled on the 10th of each month at 08:30.
SETTLEMENT_DAY = 10
SETTLEMENT_TIME = timedelta(hours=8, minutes=30)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would interpret the datetime in the local time zone."""
    return lit(value.isoformat(" ")).cast("timestamp_ntz")


def truncate_to_second(ts: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    return make_timestamp_ntz(
        year(ts), F.month(ts), day(ts), hour(ts), minute(ts), second(ts)
    )


def truncate_to_hour(ts: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return ts.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def month_start(ts: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(ts.cast("date"), "month")


def in_calendar_range(ts: Column) -> Column:
    """Return whether the timestamp is within the warehouse's supported year range."""
    return year(ts).between(FIRST_YEAR, LAST_YEAR)


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Return the calendar dimension attributes of a timestamp already truncated to whole seconds."""
    return {
        "year": year(ts).cast("smallint"),
        "month": F.month(ts).cast("smallint"),
        "day": dayofmonth(ts).cast("smallint"),
        "time": concat(substring(ts.cast("string"), -8, 8), lit(".000000")),
        "date": ts.cast("date"),
    }


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def minutes_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in minutes, as the nearest double."""
    return (seconds_between(start, end) * 1_000_000).cast("bigint") / 60_000_000


def previous_month(as_of: datetime) -> tuple[datetime, datetime]:
    """Return the half-open range of the calendar month before ``as_of``."""
    end = datetime(as_of.year, as_of.month, 1)
    return (end - timedelta(days=1)).replace(day=1), end


def in_time_range(ts: Column, start: datetime, end: datetime) -> Column:
    """Return whether ``start <= ts < end``."""
    return (ts >= timestamp_ntz_literal(start)) & (ts < timestamp_ntz_literal(end))


def settlement_timestamp(first_of_month: Column) -> Column:
    """Return the settlement timestamp in the month that starts on ``first_of_month``."""
    return first_of_month.cast("timestamp_ntz") + lit(
        timedelta(days=SETTLEMENT_DAY - 1) + SETTLEMENT_TIME
    )


def next_settlement(ts: Column) -> Column:
    """Return the first settlement timestamp at or after ``ts``."""
    month = month_start(ts)
    settlement_ts = settlement_timestamp(month)
    return when(ts <= settlement_ts, settlement_ts).otherwise(
        settlement_timestamp(add_months(month, 1))
    )


def run_number(arrival_ts: Column, cutoffs: Sequence[datetime]) -> Column:
    """Assign each row a 1-based run number using ascending ``cutoffs``. Null timestamps go to the last run."""
    cases = [
        when(arrival_ts < timestamp_ntz_literal(cutoff), run)
        for run, cutoff in enumerate(cutoffs, start=1)
    ]
    return coalesce(*cases, lit(len(cutoffs) + 1))
