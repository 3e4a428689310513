"""Tests for constraint validation: rejecting invalid rows, or raising in fail mode."""

import json
from decimal import Decimal

import pytest

from tests.support import make_df, values
from tiffin.audits import constraints as audits
from tiffin.operators.conform import TargetColumn, conform_to_schema
from tiffin.operators.constraints import (
    ConstraintViolation,
    get_valid_rows,
    enforce_constraints,
    not_negative,
    rejected,
    find_duplicate_keys,
    required,
    validate_rows,
    validate_foreign_key,
    validate_unique_key,
)


def test_reports_all_violations_and_range_check_allows_null(spark):
    df = make_df(spark, "name string, price int", [("a", 1), ("", None), (None, -1)])
    validated_df = validate_rows(df, [*required("name"), *not_negative("price")])
    assert values(get_valid_rows(validated_df)) == [("", None), ("a", 1)]
    [(reason, record)] = values(rejected(validated_df), "reason", "record")
    assert (reason, json.loads(record)) == (
        "missing_name,negative_price",
        {"name": None, "price": -1},
    )
    with pytest.raises(ConstraintViolation, match="missing_name"):
        enforce_constraints(validated_df, "fail", "prices")


def test_composite_keys_with_nulls_are_not_duplicates(spark):
    df = make_df(
        spark,
        "a int, b int, note string",
        [
            (1, 1, "x"),
            (1, 1, "x"),
            (1, 1, None),
            (1, 2, "x"),
            (1, None, "x"),
            (1, None, "x"),
        ],
    )
    assert values(find_duplicate_keys(df, ["a", "b"])) == [(1, 1, 3, 2)]
    assert values(get_valid_rows(validate_unique_key(df, ["a", "b"])), "b") == [
        None,
        None,
        2,
    ]


def test_foreign_key_allows_null_and_duplicate_parents_do_not_fan_out(spark):
    child_df = make_df(spark, "key string", [("a",), ("A",), (None,)])
    parent_df = make_df(spark, "key string", [("a",), ("a",)])
    assert values(
        validate_foreign_key(child_df, parent_df, ["key"]), "key", "reason"
    ) == [
        (None, None),
        ("A", "missing_parent"),
        ("a", None),
    ]


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    target_schema = [
        TargetColumn("name", "string", max_length=2),
        TargetColumn("price", "decimal(3,2)", 0),
        TargetColumn("count", "int", 1),
    ]
    batch_df = make_df(
        spark,
        "x string, y decimal(9,3)",
        [("\U0001f35c ", Decimal("1.005")), ("ok", None), ("long", Decimal("9.995"))],
    )
    assert values(conform_to_schema(batch_df, target_schema)) == [
        (None, None, 1, "name,price"),
        ("ok", None, 1, ""),
        ("\U0001f35c ", Decimal("1.01"), 1, ""),
    ]
    with pytest.raises(ValueError, match="columns"):
        conform_to_schema(batch_df, target_schema[:1])


@pytest.mark.parametrize(
    "check",
    [
        audits.check_not_null,
        audits.check_unique,
        audits.check_ranges,
        audits.check_foreign_keys,
        audits.conform_columns,
        audits.check_mart_rows,
    ],
)
def test_fail_mode_raises_only_on_violations(spark, messy_feeds, empty_feeds, check):
    assert check(spark, empty_feeds, on_violation="fail").isEmpty()
    with pytest.raises(ConstraintViolation):
        check(spark, messy_feeds, on_violation="fail")
