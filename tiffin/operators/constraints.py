"""Table constraints as Spark jobs: not-null, range, unique key and foreign key checks.

Validation adds two columns that are null for a valid row: ``reason`` lists the violated rules, and ``record``
holds the invalid row as JSON. Validated rows can be written as is, since tables quarantine rows with a reason,
or split with `get_valid_rows` and `rejected`. `enforce_constraints` can raise on invalid rows instead.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    split,
    struct,
    when,
)

from tiffin.functions.json import as_json
from tiffin.operators.joins import lookup_join


class OnViolation(StrEnum):
    """How a load handles rows that violate a constraint."""

    REJECT = "reject"
    FAIL = "fail"


class ConstraintViolation(ValueError):
    """Raised when a row violates a constraint in fail mode."""


@dataclass(frozen=True)
class Rule:
    """A named SQL predicate. As in a CHECK constraint, a row violates it only if the result is false."""

    name: str
    holds: str


def required(*columns: str) -> tuple[Rule, ...]:
    """Build a not-null rule for each column."""
    return tuple(
        Rule(f"missing_{column}", f"{column} IS NOT NULL") for column in columns
    )


def not_negative(*columns: str) -> tuple[Rule, ...]:
    """Build a non-negative rule for each column."""
    return tuple(Rule(f"negative_{column}", f"{column} >= 0") for column in columns)


def passes_all_rules(rules: Sequence[Rule]) -> Column:
    """Return a predicate for rows that violate no rules. As a filter, it is pushed down to the scan."""
    return expr(
        " AND ".join(f"({rule.holds}) IS NOT FALSE" for rule in rules) or "true"
    )


def violated_rule_names(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of the violated rules, in rule order, or null for a valid row."""
    names = [when(expr(f"NOT ({rule.holds})"), rule.name) for rule in rules]
    return when(~passes_all_rules(rules), concat_ws(",", *names))


def with_rejection_reason(
    df: DataFrame, reason: Column, record: Column | None = None
) -> DataFrame:
    """Add the validation columns from ``reason``. Invalid rows store ``record``, by default the whole row."""
    payload = struct(*df.columns) if record is None else record
    is_invalid = col("reason").isNotNull()
    return df.withColumn("reason", reason).withColumn(
        "record", when(is_invalid, as_json(payload))
    )


def validate_rows(
    df: DataFrame, rules: Sequence[Rule], record: Column | None = None
) -> DataFrame:
    """Validate each row against all rules in one pass."""
    return with_rejection_reason(df, violated_rule_names(rules), record)


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their total (``row_count``) and distinct (``variant_count``) row counts.

    Keys that contain a null are never duplicates.
    """
    variants = (
        df.dropna(subset=list(key))
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
    )
    counts = F.sum("_copies").alias("row_count"), count("*").alias("variant_count")
    return variants.groupBy(*key).agg(*counts).filter(col("row_count") > 1)


def validate_unique_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Flag every row that has a duplicate key."""
    duplicates = find_duplicate_keys(df.select(*key), key).select(
        *key, lit("repeated_key").alias("_fault")
    )
    joined = lookup_join(df, duplicates, key, "left")
    return with_rejection_reason(joined, col("_fault"), struct(*df.columns)).drop(
        "_fault"
    )


def validate_foreign_key(
    df: DataFrame, parents: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Flag rows whose ``key`` is missing from ``parents``. Foreign keys that contain a null are valid."""
    parent_keys = parents.select(*key).distinct().withColumn("_known", lit(True))
    is_orphan = passes_all_rules(required(*key)) & col("_known").isNull()
    joined = lookup_join(df, parent_keys, key, "left")
    return with_rejection_reason(
        joined, when(is_orphan, "missing_parent"), struct(*df.columns)
    ).drop("_known")


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows, without the validation columns."""
    return validated_df.filter("reason IS NULL").drop("reason", "record")


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated_df.filter("reason IS NOT NULL")


def get_violations(validated_df: DataFrame) -> DataFrame:
    """Explode the rejected rows into one row per violated ``rule_name``."""
    return rejected(validated_df).withColumn("rule_name", explode(split("reason", ",")))


def enforce_constraints(
    validated_df: DataFrame, on_violation: OnViolation, subject: str
) -> DataFrame:
    """Return ``validated_df``, or raise in fail mode if any row is invalid. Call this before writing."""
    if OnViolation(on_violation) is OnViolation.FAIL:
        violation = rejected(validated_df).select("reason").first()
        if violation is not None:
            raise ConstraintViolation(f"{subject}: a row breaks {violation.reason}")
    return validated_df
