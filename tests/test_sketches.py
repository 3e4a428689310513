"""Test sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import run_sql, values
from tiffin.audits.feeds import approx_heavy_hitters, find_heavy_hitters
from tiffin.definitions import build_definition_sql
from tiffin.reports.customers import (
    approx_active_customers,
    customer_sketches,
    estimate_distinct_customers,
)
from tiffin.reports.operations import PERCENTILES, approx_delivery_quantiles


@pytest.fixture(params=["medium_feeds", "messy_feeds", "empty_feeds"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_values(source_dir, sql):
    """Run a query and return a dict of the last column, keyed by a tuple of the other columns."""
    rows = [tuple(row.values()) for row in run_sql(source_dir, sql).to_pylist()]
    return {row[:-1]: row[-1] for row in rows}


def test_distinct_customer_estimates_are_within_tolerance(spark, source_dir):
    exact_counts = query_exact_values(
        source_dir,
        """SELECT restaurant.id, CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT order_user.id)
        FROM order_docs
        WHERE restaurant.id IS NOT NULL AND order_user.id IS NOT NULL AND order_date IS NOT NULL
        GROUP BY CUBE (1, 2) HAVING count(*) > 0""",
    )
    estimates = approx_active_customers(spark, source_dir).collect()
    grains = {
        (True, True): "all",
        (True, False): "month",
        (False, True): "restaurant",
        (False, False): "restaurant_month",
    }
    assert len(estimates) == len(exact_counts)
    for grain, restaurant, month, customers in estimates:
        assert grain == grains[restaurant is None, month is None]
        assert customers == pytest.approx(exact_counts[restaurant, month], rel=0.03)


def test_customer_sketches_stay_small_and_merge_without_double_counting(spark):
    orders_df = spark.range(600_000).selectExpr(
        "named_struct('id', string(id % 3)) AS restaurant",
        "named_struct('id', string(id % 100000)) AS order_user",
        "TIMESTAMP_NTZ '2024-01-05 00:00:00' AS order_date",
    )
    sketches_df = customer_sketches(orders_df)
    assert all(len(sketch) < 17_000 for sketch in values(sketches_df, "sketch"))
    assert values(
        estimate_distinct_customers(sketches_df), "customers"
    ) == pytest.approx([100_000] * 8, rel=0.03)


def test_quantile_estimates_have_bounded_rank_error(spark, source_dir):
    values_by_group = query_exact_values(
        source_dir,
        f"""SELECT CAST(date_trunc('month', delivery_ts) AS DATE), measure, list(value ORDER BY value)
        FROM (
            SELECT delivery_ts, (epoch_us(delivery_ts) - epoch_us(order_ts)) / 6e7 AS minutes,
                CAST(order_sum AS DOUBLE) AS order_sum
            FROM ({build_definition_sql("stg_deliveries")})
        ) UNPIVOT (value FOR measure IN (minutes, order_sum)) GROUP BY 1, 2""",
    )
    estimates = approx_delivery_quantiles(spark, source_dir).collect()
    assert len(estimates) == len(values_by_group) * len(PERCENTILES)
    for month, measure, percentile, count, estimate in estimates:
        ordered = values_by_group[month, measure]
        rank = count * percentile / 100
        tolerance = count / 200 + 1
        assert count == len(ordered) and estimate in ordered
        assert (
            bisect_left(ordered, estimate) + 1 - tolerance
            <= rank
            <= bisect_right(ordered, estimate) + tolerance
        )


def test_heavy_hitter_estimates_are_within_tolerance(spark, source_dir):
    shares = query_exact_values(
        source_dir,
        """SELECT kind, key, count(*) / sum(count(*)) OVER (PARTITION BY kind) FROM (
            SELECT 'restaurant' AS kind, restaurant.id AS key FROM order_docs
            UNION ALL SELECT 'user', order_user.id FROM order_docs
            UNION ALL SELECT 'product', unnest(order_items).id FROM order_docs
            UNION ALL SELECT 'courier', courier_id FROM delivery_feed
        ) WHERE key IS NOT NULL GROUP BY kind, key""",
    )
    estimates = {
        (kind, key): count / total
        for kind, key, count, total in approx_heavy_hitters(spark, source_dir).collect()
    }
    assert {key for key, share in shares.items() if share >= 0.01} <= estimates.keys()
    assert all(
        shares[key] >= 0.005 and abs(shares[key] - share) <= 0.001
        for key, share in estimates.items()
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 250 = 1 THEN 'light' ELSE string(id) END AS key_value"
    [(key, count)] = values(
        find_heavy_hitters(spark.range(500_000).selectExpr("'user' AS kind", key_expr)),
        "key_value",
        "estimated_count",
    )
    assert (key, count) == ("heavy", pytest.approx(5000, abs=500))
