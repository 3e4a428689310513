"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.support import get_executed_plan
from tiffin.catalog import JOBS
from tiffin.operators.joins import lookup_join
from tiffin.operators.merge import first_per_key
from tiffin.operators.running import running_sum
from tiffin.session import configure

N_ROWS = 90_000


def make_skewed_df(session):
    return session.range(N_ROWS, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key"
    )


def largest_partition_share(df) -> float:
    return (
        df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0] / N_ROWS
    )


def test_first_per_key_applies_partial_group_limit_before_shuffle(wide_spark):
    plan = get_executed_plan(first_per_key(make_skewed_df(wide_spark), ["key"], ["id"]))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_lookup_join_uses_skew_join_with_aggregated_lookup_table(spark):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = make_skewed_df(session)
    assert "skew=true" in get_executed_plan(
        lookup_join(df, df.groupBy("key").count(), ["key"], "left")
    )


def test_running_sum_distributes_single_group_across_partitions(wide_spark):
    result = running_sum(make_skewed_df(wide_spark), [], ["id"], col("id"), "total")
    assert largest_partition_share(result.filter("total >= 0")) < 0.5


@pytest.mark.parametrize(
    "name",
    [
        "sales_rollup",
        "monthly_platform_margin",
        "check_mart_rows",
        "order_amount_reconciliation",
        "check_ranges",
    ],
)
def test_reports_avoid_python_udfs_and_cross_joins_and_parse_json_once(
    spark, small_feeds, name
):
    plan = JOBS[name](spark, small_feeds)._jdf.queryExecution().sparkPlan().toString()
    assert not re.search("Python|Cartesian|NestedLoop", plan)
    assert (
        sum(
            "from_json(" in line and "product_payments" in line
            for line in plan.splitlines()
        )
        == 1
    )


def test_scans_push_down_cursor_filters_and_prune_nested_columns(spark, small_feeds):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    assert re.search(
        r"PushedFilters: \[.*GreaterThan\(id,",
        get_executed_plan(JOBS["scan_relational_incremental"](session, small_feeds)),
    )
    top_k_plan = get_executed_plan(JOBS["top_k_newest"](session, small_feeds))
    assert re.search(r"PushedFilters: \[.*GreaterThan\(update_ts,", top_k_plan)
    assert "TakeOrderedAndProject" in top_k_plan and "order_items" not in top_k_plan
