"""Conform a batch to a target schema by column position."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, length, lit, struct, when


@dataclass(frozen=True)
class TargetColumn:
    """A column of the target schema. ``default`` applies only when the column is missing from the batch."""

    name: str
    data_type: str
    default: int | str | None = None
    max_length: int | None = None


def conform_to_schema(
    batch: DataFrame, target: Sequence[TargetColumn], raw: str | None = None
) -> DataFrame:
    """Rename and cast the batch's columns to the target schema by position, and add missing columns.

    A value that is too long or fails to cast becomes null and is never truncated. ``misfits`` is a
    comma-separated list of those columns, empty if all values are valid. ``raw`` names an optional struct
    column that holds the original values.
    """
    if len(batch.columns) > len(target):
        raise ValueError(
            f"The batch has {len(batch.columns)} columns, the target only {len(target)}."
        )
    supplied = target[: len(batch.columns)]
    omitted = target[len(batch.columns) :]

    values, invalid_cols = [], []
    for column in supplied:
        raw_value = col(column.name)
        cast_value = raw_value.try_cast(column.data_type)
        if column.max_length is not None:
            cast_value = when(length(raw_value) <= column.max_length, cast_value)
        values.append(cast_value.alias(column.name))
        invalid_cols.append(
            when(raw_value.isNotNull() & cast_value.isNull(), column.name)
        )
    defaults = [
        lit(column.default).cast(column.data_type).alias(column.name)
        for column in omitted
    ]

    renamed = batch.toDF(*[column.name for column in supplied])
    raw_cols = [struct(*renamed.columns, *defaults).alias(raw)] if raw else []
    return renamed.select(
        *values, *defaults, concat_ws(",", *invalid_cols).alias("misfits"), *raw_cols
    )
