"""Explode arrays, and serialise and parse the JSON payloads of document envelopes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    struct,
)

from tiffin.functions.json import as_json


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating expensive expressions in downstream filters.

    Catalyst pushes a filter below a projection by inlining the expressions, so a parse would run once per
    reference. It cannot push such a filter below a generator, so a single-row generator acts as a barrier.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    values = struct(*[value.alias(name) for name, value in columns.items()])
    return df.select(*passthrough_cols, inline(array(values)))


def explode_with_position(
    df: DataFrame,
    array_col: str,
    pos_col: str,
    element_col: str,
    *,
    outer: bool = False
) -> DataFrame:
    """Explode ``array_col`` into one row per element, with its 1-based position in ``pos_col``.

    With ``outer``, a null or empty array produces one row with a null position and element.
    """
    explode = posexplode_outer if outer else posexplode
    exploded = df.select("*", explode(array_col).alias(pos_col, element_col)).drop(
        array_col
    )
    return exploded.withColumn(pos_col, col(pos_col) + 1)


def serialise_payload(documents: DataFrame, payload_cols: Sequence[str]) -> DataFrame:
    """Serialise ``payload_cols`` to a JSON object in ``object_value``, and set ``as_exported`` to false."""
    return documents.withColumns(
        {"object_value": as_json(struct(*payload_cols)), "as_exported": lit(False)}
    )


def parse_payload(envelopes: DataFrame, schema: str) -> DataFrame:
    """Parse the payload fields listed in ``schema`` into columns. The parser skips all other fields."""
    return envelopes.select("*", inline(array(from_json("object_value", schema))))
