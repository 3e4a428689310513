"""Test incremental runs: no duplicate payments, no data loss, and work proportional to the new data."""

import json
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    assert_same_rows,
    parse_ts,
    courier,
    run_sql_definition,
    delivery,
    get_executed_plan,
    feed,
    make_df,
    order,
    make_payment,
    restaurant,
    make_transaction,
    user,
    values,
)
from tiffin.catalog import JOBS
from tiffin.operators.constraints import ConstraintViolation
from tiffin.operators.merge import insert_if_absent, upsert
from tiffin.plans import marts, requeue, staging, tables, warehouse
from tiffin.plans.options import LoadOptions
from tiffin.plans.tables import open_layers
from tiffin.session import configure, materialize, run_concurrently
from tiffin.storage import TableSpec
from tiffin.storage.buckets import BUCKETS_SETTING

UPDATE = LoadOptions(on_conflict="update")


def load(layers, options=LoadOptions(), **rows_by_feed):
    sources = {
        name: feed(layers.staging.spark, name, rows_by_feed[name])
        for name in rows_by_feed
    }
    staging.stage_all(
        sources,
        layers.staging,
        [load_spec for load_spec in staging.LOADS if load_spec.feed in rows_by_feed],
        options,
    )
    warehouse.load_warehouse(layers.staging, layers.warehouse, options=options)


def load_one_sale(layers, options=LoadOptions(), placed="2024-01-15 12:00:00"):
    sale_feeds = {
        "order_docs": [order("o1", placed)],
        "bonus_outbox": [make_transaction(1, "o1", [make_payment()], placed)],
    }
    load(
        layers,
        options,
        user_export=[user()],
        restaurant_docs=[restaurant(p1=100)],
        **sale_feeds,
    )


def run_staging(layers, load_spec, rows, **options):
    source_df = feed(layers.staging.spark, load_spec.feed, rows)
    return staging.stage(
        load_spec, source_df, layers.staging, LoadOptions(**options)
    ).table


def run_settlement(layers, as_of):
    return marts.load_restaurant_settlement(
        layers.warehouse, layers.marts, parse_ts(as_of)
    )


@pytest.fixture
def bucketing_spark(spark):
    session = configure(spark.newSession())
    session.conf.set(BUCKETS_SETTING, "8")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_cancellation_is_applied_after_user_login_is_reassigned(layers):
    load_one_sale(layers, UPDATE)
    cancelled_order = order(
        "o1",
        final_status="CANCELLED",
        update_ts=parse_ts("2024-01-20"),
        fetched_at=parse_ts("2024-01-20"),
    )
    load(
        layers,
        UPDATE,
        user_export=[user("u2", updated="2024-01-18")],
        order_docs=[cancelled_order],
    )
    orders = layers.warehouse.table(tables.ORDERS)
    assert (
        values(orders.read(), "order_status") == ["CANCELLED"]
        and orders.pending().isEmpty()
    )
    assert run_settlement(layers, "2024-02-10 08:30").read().isEmpty()
    plan = get_executed_plan(orders.read().filter("timestamp_id > 7"))
    assert (
        re.search(r"PushedFilters: \[.*GreaterThan\(timestamp_id", plan)
        and "Window" not in plan
    )


def test_repeated_or_out_of_order_settlements_do_not_pay_a_sale_twice(layers):
    load_one_sale(layers, placed="2024-02-10 12:00:00")
    for as_of in ("2024-02-10 08:30", "2024-03-10 08:30"):
        run_settlement(layers, as_of)
    for as_of in ("2024-02-10 18:00", "2024-02-10 06:00", "2024-02-20 08:30"):
        with pytest.raises(ValueError, match="2024-03-10"):
            run_settlement(layers, as_of)
    run_settlement(layers, "2024-02-10 08:30")
    report_df = run_settlement(layers, "2024-03-10 18:00").read()
    assert values(report_df, "settlement_date", "orders_total_sum") == [
        (date(2024, 3, 10), 100)
    ]


def test_pending_sale_line_is_stored_once_and_keeps_its_original_id(layers, root):
    events = [
        make_transaction(event_id, key, [make_payment()])
        for event_id, key in enumerate(["late", "o1", "late", "o2"], 1)
    ]
    parent_feeds = {"user_export": [user()], "restaurant_docs": [restaurant(p1=100)]}
    load(layers, **parent_feeds, order_docs=[order("o1")], bonus_outbox=events[:3])
    load(layers, order_docs=[order("o2", "2024-01-16")], bonus_outbox=events)
    assert values(layers.warehouse.table(tables.SALES).pending(), "event_id") == [1, 3]
    load(layers, order_docs=[order("late", "2024-01-17")])
    assert (
        len(list(Path(root).glob("warehouse/fact_product_sales/*/outcome=pending")))
        == 1
    )

    sales = layers.warehouse.table(tables.SALES)
    for _ in range(2):
        assert values(sales.read(), "event_id", "id") == [
            (1, 1),
            (2, 2),
            (3, 3),
            (4, 4),
        ]
        assert sales.pending().isEmpty()
        sales.compact()


def test_latest_order_version_stays_pending_until_all_parents_arrive(layers):
    def get_pending_orders():
        return values(
            layers.warehouse.table(tables.ORDERS).pending(),
            "order_status",
            "waiting_for",
        )

    load(layers, UPDATE, order_docs=[order("o1", final_status="OPEN")])
    load(layers, UPDATE, order_docs=[order("o1", "2024-01-16")])
    assert get_pending_orders() == [("CLOSED", "user_id,restaurant_id")]
    load(layers, UPDATE, user_export=[user()])
    assert get_pending_orders() == [("CLOSED", "restaurant_id")]
    load(layers, UPDATE, restaurant_docs=[restaurant()])
    assert get_pending_orders() == [] and values(
        layers.warehouse.table(tables.ORDERS).read(), "order_status"
    ) == ["CLOSED"]


def test_poll_split_across_two_runs_is_fully_staged(layers):
    couriers = [courier("c1"), courier("c2")]
    deliveries = [delivery("o1"), delivery("o2", order_ts="2023-01-01 00:00:00")]
    for load_spec, rows in (
        (staging.COURIERS, couriers),
        (staging.DELIVERIES, deliveries),
    ):
        run_staging(layers, load_spec, rows[:1], follow="arrival")
        assert (
            run_staging(layers, load_spec, rows, follow="arrival").read().count() == 2
        )


def test_type_mismatch_is_rejected_with_column_name_and_raw_value(spark, layers):
    source_df = make_df(
        spark,
        "id long, at string, kind string, body string",
        [(1, "31/12/2023", None, "{}")],
    )
    [rejected_row] = (
        staging.stage(staging.EVENTS, source_df, layers.staging)
        .table.rejected()
        .collect()
    )
    assert rejected_row.reason == "misfit_event_ts,missing_event_type"
    assert json.loads(rejected_row.record)["event_ts"] == "31/12/2023"


def test_invalid_row_behind_id_cursor_counts_as_old(spark, layers):
    source_df = feed(spark, "bonus_users", [(-1, None), (0, None), (1, "u1")])
    counts_df = staging.stage(staging.MEMBERS, source_df, layers.staging).account_for(
        source_df
    )
    assert values(counts_df, "rows_old", "rows_rejected", "rows_loaded") == [(1, 1, 1)]


def test_far_future_cursor_is_reported(layers, caplog):
    rows = [delivery("o1", order_ts="2500-01-01 00:00:00")]
    with pytest.raises(ConstraintViolation, match="2500"):
        run_staging(layers, staging.DELIVERIES, rows, on_violation="fail")
    assert run_staging(layers, staging.DELIVERIES, rows).read().count() == 1
    assert "takes the cursor to 2500" in caplog.text


@pytest.mark.parametrize("follow", ["source", "arrival"])
@pytest.mark.parametrize(
    "entry", [staging.DELIVERIES, staging.USERS], ids=["deliveries", "users"]
)
def test_incremental_run_parses_only_previous_and_new_polls(
    spark, layers, tmp_path, monkeypatch, entry, follow
):
    def land_and_stage(days):
        timestamps = {f"key{day}": f"2024-01-{day:02} 12:00:00" for day in days}
        rows = [
            user(key, updated=ts) if entry is staging.USERS else delivery(key, ts)
            for key, ts in timestamps.items()
        ]
        feed(spark, entry.feed, rows).write.mode("append").parquet(
            str(tmp_path / "feed")
        )
        source_df = spark.read.parquet(str(tmp_path / "feed"))
        return staging.stage(
            entry, source_df, layers.staging, LoadOptions(follow=follow)
        ).table

    land_and_stage(range(1, 21))
    materialized_dfs = []
    monkeypatch.setattr(
        staging,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    assert land_and_stage([21]).read().count() == 21
    [parsed_df] = materialized_dfs
    assert parsed_df.count() == 2 and re.search(
        r"PushedFilters: \[Or.*GreaterThanOrEqual", get_executed_plan(parsed_df)
    )


@pytest.mark.parametrize("small_batch", [0, 2_000_000])
def test_loads_return_same_rows_above_large_table_threshold(
    spark, messy_feeds, layers, monkeypatch, small_batch
):
    monkeypatch.setattr("tiffin.storage.table.LARGE_TABLE", 1)
    monkeypatch.setattr("tiffin.operators.joins.SMALL_BATCH", small_batch)
    table = layers.staging.table(TableSpec("numbers", "id bigint", key=("id",)))
    table.append(spark.range(5))
    batch_df = make_df(spark, "id int", [(3,), (4,), (5,)])
    assert values(insert_if_absent(table.read_for(batch_df), batch_df, ["id"])) == [5]
    assert_jobs_match_definitions(
        spark,
        messy_feeds,
        "nightly_warehouse_runs",
        "upsert_orders",
        "stream_stage_deliveries",
    )


def test_loads_return_same_rows_with_bucketed_tables(bucketing_spark, messy_feeds):
    assert_jobs_match_definitions(
        bucketing_spark,
        messy_feeds,
        "run_month_end_in_update_mode",
        "stream_stage_deliveries",
    )


def assert_jobs_match_definitions(spark, source_dir, *job_names):
    jobs = {
        name: lambda name=name: JOBS[name](spark, source_dir).toArrow()
        for name in job_names
    }
    for name, actual in run_concurrently(spark, jobs).items():
        assert_same_rows(actual, run_sql_definition(source_dir, name))


def test_merge_does_not_shuffle_bucketed_table(bucketing_spark, root):
    layers = open_layers(bucketing_spark, root)
    for order_ts in ("2024-01-15 12:00:00", "2024-01-16 12:00:00"):
        keys = ["o1", order_ts]
        run_staging(
            layers, staging.DELIVERIES, [delivery(key, order_ts) for key in keys]
        )
        run_staging(
            layers,
            staging.ORDERS,
            [order(key, order_ts) for key in keys],
            on_conflict="update",
        )

    for spec, merge in (
        (tables.STG_DELIVERIES, insert_if_absent),
        (tables.STG_ORDERS, upsert),
    ):
        existing_df = open_layers(bucketing_spark, root).staging.table(spec).read()
        assert existing_df.count() == 3
        batch_df = make_df(
            bucketing_spark, f"{spec.key[0]} string", [("o1",), ("o9",)]
        ).withColumn("load_batch", lit(0))
        plan = get_executed_plan(merge(existing_df, batch_df, spec.key))
        assert (
            plan.count("Exchange") == 1
            and "Bucketed: true" in plan
            and "Bucketed: false" not in plan
        )


def test_retry_loads_corrected_rows_once_and_keeps_others_quarantined(spark, layers):
    rows = [
        *[delivery("o1", address=None)] * 2,
        delivery("o2", rate="4.5", address=None),
        delivery("o3", rate="x"),
    ]
    cursors = run_staging(
        layers, staging.DELIVERIES, [*rows, delivery("o4", "2024-02-01 12:00:00")]
    ).progress.cursors
    address_updates = [
        ("o1", "first try"),
        ("o1", "2 Test Lane"),
        ("o2", "3 Test Lane"),
    ]
    corrections = [
        (index, key, f"trip-{key}", "address", value)
        for index, (key, value) in enumerate(address_updates)
    ]

    def retry(*repair_rules):
        outcomes_df = requeue.retry_quarantine(
            layers.staging,
            feed(spark, "delivery_corrections", corrections),
            *repair_rules,
        )
        return values(outcomes_df, "outcome"), values(
            layers.staging.table(tables.STG_DELIVERIES).rejected(), "reason"
        )

    assert retry() == (["loaded", "rejected", "rejected", "repeated"], ["rate", "rate"])
    assert retry() == (["rejected", "rejected"], ["rate", "rate"])
    assert retry(requeue.rounded_rate) == (["loaded", "rejected"], ["rate"])
    table = layers.staging.table(tables.STG_DELIVERIES)
    assert values(table.read(), "address", "rate") == [
        (f"{number} Test Lane", 5) for number in (1, 2, 3)
    ]
    assert table.progress.cursors == cursors
