"""Incremental reads of an append-only relational table by its integer id."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators.cursors import is_after_cursor

# Some JDBC drivers buffer the entire result set in memory unless a fetch size is set.
_FETCH_SIZE = "10000"


@dataclass(frozen=True)
class JdbcTable:
    """Connection settings for a JDBC source table.

    Attributes:
        url: JDBC URL, which must be reachable from the executors.
        table: Table name in the source database.
        properties: User, password and other connection properties.
        connections: Number of id ranges to read in parallel.
    """

    url: str = field(repr=False)
    table: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16


def read_incremental(
    spark: SparkSession, source: DataFrame | JdbcTable, id_column: str, cursor: int
) -> DataFrame:
    """Read rows with an id greater than ``cursor``, pushing the predicate down to the source."""
    if isinstance(source, JdbcTable):
        source = _read_in_ranges(spark, source, id_column, cursor)
    return source.filter(is_after_cursor(id_column, cursor))


def _read_in_ranges(
    spark: SparkSession, source: JdbcTable, id_column: str, cursor: int
) -> DataFrame:
    """Partition the read over new ids only. Using the full range would skew all rows into the last partition."""
    properties = {
        "fetchsize": _FETCH_SIZE,
        "preferTimestampNTZ": "true",
        **source.properties,
    }
    bounds_query = f"""(
        SELECT MIN({id_column}) AS lowest, MAX({id_column}) AS highest
        FROM {source.table} WHERE {id_column} > {int(cursor)}
    ) new_ids"""
    min_id, max_id = spark.read.jdbc(
        source.url, bounds_query, properties=properties
    ).first()
    if min_id is None:
        return spark.read.jdbc(source.url, source.table, properties=properties).limit(0)
    df = spark.read.jdbc(
        source.url,
        source.table,
        column=id_column,
        lowerBound=int(min_id),
        upperBound=int(max_id),
        numPartitions=source.connections,
        properties=properties,
    )
    # Enforce the upper bound so a retried task reads the same rows even if the table has grown.
    return df.filter(~is_after_cursor(id_column, int(max_id)))
