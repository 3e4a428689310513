"""SCD Type 2 dimensions, where a row is valid from ``active_from`` (inclusive) to ``active_to`` (exclusive).

A key's versions are contiguous, and its first version also applies to all earlier timestamps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, greatest, lead, lit, when

from tiffin.functions.calendar import OPEN_END, timestamp_ntz_literal
from tiffin.operators.cursors import high_water_mark
from tiffin.operators.joins import lookup_join
from tiffin.operators.merge import first_per_key, union_by_name
from tiffin.operators.running import later_min, running_sum
from tiffin.session import materialize

# Maximum number of versions that a row is compared with in one join.
PAGE_SIZE = 64


def close_versions(versions: DataFrame, key: str) -> DataFrame:
    """Set ``active_to`` to the key's next ``active_from``, or to ``OPEN_END`` for the latest version."""
    with_next_start = later_min(
        versions.drop("active_to"),
        [key],
        ["active_from"],
        col("active_from"),
        "active_to",
    )
    return with_next_start.withColumn(
        "active_to", coalesce("active_to", timestamp_ntz_literal(OPEN_END))
    )


def append_versions(
    stored: DataFrame, batch: DataFrame, key: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the rows to upsert for ``batch``: new versions, and stored versions whose ``active_to`` changes.

    A late-arriving version splits the interval that it falls in. Among stored or new versions with the same
    start, the one with the smallest ``tiebreakers`` is kept, so the history is independent of batch boundaries.
    """
    affected = lookup_join(stored, batch.select(key).distinct(), [key], "left_semi")
    candidates = union_by_name(
        [batch, affected.withColumnRenamed("active_to", "_stored_end")]
    )
    deduplicated = first_per_key(
        candidates, [key, "active_from"], [*tiebreakers, "_stored_end"]
    )
    closed = close_versions(deduplicated, key)
    return closed.filter(~col("active_to").eqNullSafe(col("_stored_end"))).drop(
        "_stored_end"
    )


def filter_covered_by_versions(
    df: DataFrame, versions: DataFrame, key: str, ts_col: str
) -> DataFrame:
    """Keep the rows that have an active version at ``ts_col``, without resolving which version it is."""
    history_ends = versions.groupBy(key).agg(
        _end_of_history(F.max("active_from")).alias("_end")
    )
    return (
        lookup_join(df, history_ends, [key])
        .filter(col(ts_col) < col("_end"))
        .drop("_end")
    )


def join_versions(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    ts_col: str,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """As-of join each row to the version active at ``ts_col``, with nulls where there is none.

    ``versions`` needs only ``key`` and ``active_from``, unique together. A plain range join would compare
    every row with every version of its key. Instead, long histories get a multi-level page index, like a
    B-tree, which is traversed with one small range join per level.
    """
    leaves, *index_levels = _build_page_index(versions, key, page_size)
    with_page = df.withColumn("_page", lit(0).cast("bigint"))
    for entries in reversed(index_levels):
        # Keys with a single entry need no index lookup, which keeps the upper levels small.
        with_page = _descend_index_level(
            with_page, entries.filter("_entry > 0 OR NOT _is_first"), key, ts_col
        ).drop("active_from")

    history_end = when(col("_entry") == 0, _end_of_history(col("active_from")))
    leaves = leaves.withColumn("_ends", coalesce("_ends", history_end))
    return _descend_index_level(with_page, leaves, key, ts_col).drop("_page")


def _build_page_index(versions: DataFrame, key: str, page_size: int) -> list[DataFrame]:
    """Build the index levels bottom-up, from the versions to a single root page per key.

    Each level numbers a key's entries from 0, newest first. Entry n is on page ``n div page_size``, and
    that page number is the page's entry number on the next level.
    """
    max_versions = high_water_mark(versions.groupBy(key).count(), "count", default=0)
    newest_first = desc("active_from")
    if max_versions <= page_size:
        row_number = F.row_number().over(Window.partitionBy(key).orderBy(newest_first))
        numbered = versions.withColumn("_entry", row_number)
    else:
        numbered = materialize(
            running_sum(versions, [key], [newest_first], lit(1), "_entry")
        )

    levels = [numbered.withColumn("_entry", col("_entry") - 1)]
    page = expr(f"_entry div {page_size}")
    while page_size ** len(levels) < max_versions:
        pages = levels[-1].groupBy(key, page.alias("_entry"))
        levels.append(pages.agg(F.min("active_from").alias("active_from")))

    page_window = Window.partitionBy(key, "_page").orderBy("active_from")
    bounds = {
        "_is_first": F.row_number().over(page_window) == 1,
        "_ends": lead("active_from").over(page_window),
    }
    return [level.withColumn("_page", page).withColumns(bounds) for level in levels]


def _descend_index_level(
    df: DataFrame, entries: DataFrame, key: str, ts_col: str
) -> DataFrame:
    """Join each row to the matching entry on its ``_page``, then set ``_page`` to that entry's child page."""
    ts, end_ts = col(ts_col), col("_ends")
    has_started = ts.isNotNull() & (col("_is_first") | (ts >= col("active_from")))
    matched = lookup_join(
        df,
        entries,
        [key, "_page"],
        "left",
        where=has_started & (end_ts.isNull() | (ts < end_ts)),
    )
    return matched.withColumn("_page", coalesce("_entry", lit(0))).drop(
        "_entry", "_is_first", "_ends"
    )


def _end_of_history(last_start: Column) -> Column:
    return greatest(last_start, timestamp_ntz_literal(OPEN_END))
