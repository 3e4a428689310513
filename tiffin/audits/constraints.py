"""Data quality checks for rows that would violate warehouse constraints.

Each check reports violations by default. With ``on_violation="fail"`` it raises instead, so it can be used
to block a load.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit

from tiffin.functions.calendar import previous_month, in_time_range
from tiffin.operators.conform import TargetColumn, conform_to_schema
from tiffin.operators.constraints import (
    OnViolation,
    Rule,
    passes_all_rules,
    enforce_constraints,
    not_negative,
    rejected,
    find_duplicate_keys,
    validate_rows,
    validate_foreign_key,
    get_violations,
    with_rejection_reason,
)
from tiffin.operators.merge import union_by_name
from tiffin.plans import marts, model, staging, tables
from tiffin.plans.runs import DEFAULT_RUN_TIME
from tiffin.plans.views import open_views
from tiffin.sources.delivery_api import typed_deliveries
from tiffin.sources.feeds import Feeds

REQUIRED_COLUMNS = {
    "order_docs": (
        "restaurant.id",
        "order_user.id",
        "order_date",
        "final_status",
        "update_ts",
    ),
    "restaurant_docs": ("restaurant_name", "update_ts"),
    "delivery_feed": (
        "order_id",
        "order_ts",
        "delivery_id",
        "courier_id",
        "address",
        "delivery_ts",
        "rate",
    ),
    "courier_feed": ("courier_id", "courier_name"),
    "bonus_outbox": ("event_ts", "event_type", "event_value"),
    "bonus_users": ("order_user_id",),
}
UNIQUE_COLUMNS = {
    "order_docs": "object_id",
    "restaurant_docs": "object_id",
    "delivery_feed": "order_id",
    "courier_feed": "courier_id",
}
PRICE_LIST = (
    TargetColumn("restaurant_name", "string", max_length=tables.MAX_PAYEE_NAME_LENGTH),
    TargetColumn("product_id", "string"),
    TargetColumn("price", "decimal(14,2)", default=0),
    TargetColumn("quantity", "int", default=0),
)


def check_not_null(
    spark: SparkSession, source_dir: str, on_violation: OnViolation = OnViolation.REJECT
) -> DataFrame:
    """Count nulls in required source columns by table, column and row key (the row's first column)."""
    feeds = Feeds(spark, source_dir)
    validated_dfs = []
    for name, columns in REQUIRED_COLUMNS.items():
        rules = [Rule(column, f"{column} IS NOT NULL") for column in columns]
        df = feeds[name]
        validated_dfs.append(
            _select_violations(validate_rows(df, rules), df.columns[0], table_name=name)
        )
    violations = get_violations(
        enforce_constraints(
            union_by_name(validated_dfs), on_violation, "required columns"
        )
    )
    return _count(
        violations,
        ["table_name", col("rule_name").alias("column_name"), "row_key"],
        "row_count",
    )


def check_unique(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    on_violation: OnViolation = OnViolation.REJECT,
) -> DataFrame:
    """List duplicate keys. A ``variant_count`` of 1 means exact duplicates; more means conflicting rows."""
    views = open_views(spark, source_dir, root)
    checks = {
        f"{feed}.{key}": (views.feeds[feed].drop("fetched_at"), key)
        for feed, key in UNIQUE_COLUMNS.items()
    }
    checks["stg_users.login"] = (
        model.user_rows(views.staged(staging.USERS)),
        "user_login",
    )
    report = union_by_name(
        find_duplicate_keys(df, [key]).select(
            lit(name).alias("key_name"),
            col(key).alias("key_value"),
            "row_count",
            "variant_count",
        )
        for name, (df, key) in checks.items()
    )
    enforce_constraints(
        with_rejection_reason(report, col("key_name")), on_violation, "unique keys"
    )
    return report


def check_ranges(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    on_violation: OnViolation = OnViolation.REJECT,
) -> DataFrame:
    """Count out-of-range percentages, prices, years and sales amounts. Nulls are not violations."""
    views = open_views(spark, source_dir, root)
    feeds = views.feeds
    checks = {
        "rank_percent": (feeds["bonus_ranks"], "id", [tables.PERCENT_NOT_NEGATIVE]),
        "product_price": (
            model.menu_items(feeds["restaurant_docs"]),
            "restaurant_key",
            [tables.PRICE_IN_RANGE],
        ),
        "order_year": (
            feeds["order_docs"],
            "object_id",
            [tables.year_in_calendar("order_date")],
        ),
        "delivery_year": (
            typed_deliveries(feeds["delivery_feed"]),
            "order_id",
            tables.DELIVERIES.rules,
        ),
        "sale_amount": (
            model.sale_rows(views.payment_lines()),
            "event_id",
            not_negative(*tables.SALE_MEASURES),
        ),
    }
    validated_df = union_by_name(
        _select_violations(validate_rows(df, rules), key, rule_name=name)
        for name, (df, key, rules) in checks.items()
    )
    return _count(
        rejected(enforce_constraints(validated_df, on_violation, "ranges")),
        ["rule_name", "row_key"],
        "violations",
    )


def check_foreign_keys(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    on_violation: OnViolation = OnViolation.REJECT,
) -> DataFrame:
    """List staged foreign key values with no parent row in the warehouse, for all seven relationships."""
    views = open_views(spark, source_dir, root)
    views.keep_documents()
    orders = model.order_rows(views.staged(staging.ORDERS))
    child_keys = [
        _unpivot_foreign_keys(
            orders,
            order_restaurant="restaurant_key",
            order_user="user_key",
            order_time="order_ts",
        ),
        _unpivot_foreign_keys(
            model.menu_items(views.staged(staging.RESTAURANTS)),
            product_restaurant="restaurant_key",
        ),
        _unpivot_foreign_keys(
            views.payment_lines(), sale_order="order_id", sale_product="product_id"
        ),
        _unpivot_foreign_keys(views.staged_deliveries(), delivery_courier="courier_id"),
    ]
    order_timestamps = orders.select(col("order_ts").alias("ts")).filter(
        passes_all_rules(tables.CALENDAR.rules)
    )
    parent_keys = [
        _unpivot_foreign_keys(
            views.restaurants(),
            order_restaurant="restaurant_id",
            product_restaurant="restaurant_id",
        ),
        _unpivot_foreign_keys(views.users(), order_user="user_id"),
        _unpivot_foreign_keys(order_timestamps, order_time="ts"),
        _unpivot_foreign_keys(views.orders(), sale_order="order_key"),
        _unpivot_foreign_keys(views.products(), sale_product="product_id"),
        _unpivot_foreign_keys(views.couriers(), delivery_courier="courier_id"),
    ]
    # Pre-aggregate to one child row per key so that hot keys do not skew the join.
    join_keys = ["relation", "parent_key"]
    validated_df = validate_foreign_key(
        _count(union_by_name(child_keys), join_keys, "child_count"),
        union_by_name(parent_keys),
        join_keys,
    )
    return rejected(
        enforce_constraints(validated_df, on_violation, "references")
    ).select(*join_keys, "child_count")


def conform_columns(
    spark: SparkSession, source_dir: str, on_violation: OnViolation = OnViolation.REJECT
) -> DataFrame:
    """Conform menu items to the price list schema by column position, listing failures in ``misfits``."""
    documents = Feeds(spark, source_dir)["restaurant_docs"]
    items = documents.select("restaurant_name", explode("menu").alias("item"))
    conformed_df = conform_to_schema(
        items.select("restaurant_name", "item.id", "item.price"), PRICE_LIST
    )
    enforce_constraints(
        validate_rows(conformed_df, [Rule("misfit", "misfits = ''")]),
        on_violation,
        "price list",
    )
    return conformed_df


def check_mart_rows(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
    on_violation: OnViolation = OnViolation.REJECT,
) -> DataFrame:
    """List the payouts that a settlement at ``as_of`` would reject, with one row per violated rule."""
    views = open_views(spark, source_dir, root)
    deliveries = views.deliveries().filter(
        in_time_range(col("delivery_ts"), *previous_month(as_of))
    )
    sales = views.closed_sales().filter(
        marts.in_period("order_ts", views.settled_until(as_of), as_of)
    )
    payouts = {
        "courier": validate_rows(
            marts.build_courier_ledger(deliveries, views.couriers()),
            tables.COURIER_LEDGER.rules,
        ),
        "restaurant": validate_rows(
            marts.build_restaurant_settlement(sales, views.restaurants(), as_of),
            tables.RESTAURANT_SETTLEMENT.rules,
        ),
    }
    validated_df = union_by_name(
        df.select(
            lit(payee_type).alias("payee_type"),
            col(f"{payee_type}_key").alias("payee_key"),
            "orders_count",
            "reason",
        )
        for payee_type, df in payouts.items()
    )
    violations = get_violations(
        enforce_constraints(validated_df, on_violation, "payouts")
    )
    return violations.select("payee_type", "payee_key", "rule_name", "orders_count")


def _select_violations(validated_df: DataFrame, key: str, **labels: str) -> DataFrame:
    label_columns = [lit(label).alias(name) for name, label in labels.items()]
    return validated_df.select(
        *label_columns, col(key).cast("string").alias("row_key"), "reason"
    )


def _count(df: DataFrame, by: Sequence[Column | str], name: str) -> DataFrame:
    return df.groupBy(*by).agg(count("*").alias(name))


def _unpivot_foreign_keys(df: DataFrame, **columns: str) -> DataFrame:
    """Unpivot the given key columns into (``relation``, ``parent_key``) rows."""
    keys = [
        col(column).cast("string").alias(relation)
        for relation, column in columns.items()
    ]
    return df.select(*keys).unpivot([], list(columns), "relation", "parent_key")
