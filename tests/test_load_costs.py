"""Test that loads avoid redundant parsing, shuffles and writes."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random
from threading import Event

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get_json_object, udf

from tests.support import (
    parse_ts,
    courier,
    delivery,
    get_executed_plan,
    feed,
    make_df,
    order,
    make_payment,
    measure_shuffle_bytes,
    make_transaction,
    user,
    values,
)
from tiffin.operators.ids import assign_consecutive_ids
from tiffin.operators.merge import split_merge_candidates
from tiffin.plans import staging, tables, warehouse
from tiffin.plans.options import LoadOptions, OnConflict
from tiffin.storage import TableSpec
from tiffin.streaming import followers, jobs


def test_downstream_load_waits_for_in_progress_parent_staging(
    spark, layers, monkeypatch
):
    original_take_all = staging.StagingRun.take_all
    parents_started = Event()
    children_staged = Event()
    row_counts = []

    def stage_parents_last(run, df):
        if run.load is staging.COURIERS:
            parents_started.set()
            assert children_staged.wait(300)
            time.sleep(1)
        original_take_all(run, df)
        children_staged.set()

    monkeypatch.setattr(staging.StagingRun, "take_all", stage_parents_last)
    downstream_load = followers.DownstreamLoad(
        (staging.COURIERS, staging.DELIVERIES),
        lambda layers: row_counts.append(
            layers.staging.table(tables.STG_COURIERS).progress.rows_written
        ),
    )
    couriers_df = feed(spark, "courier_feed", [courier()])
    with ThreadPoolExecutor() as pool:
        parent_future = pool.submit(
            jobs._process_batch,
            staging.COURIERS,
            layers,
            [downstream_load],
            couriers_df,
        )
        assert parents_started.wait(300)
        jobs._process_batch(
            staging.DELIVERIES,
            layers,
            [downstream_load],
            feed(spark, "delivery_feed", [delivery("o1")]),
        )
        parent_future.result()
    assert row_counts == [1, 1]


def test_only_duplicate_and_existing_keys_are_merge_candidates(spark):
    existing_df = make_df(spark, "key bigint", [(1,), (2,)])
    batch_df = make_df(spark, "key int", [(2,), (3,), (3,), (4,), (None,), (None,)])
    assert list(
        map(values, split_merge_candidates(existing_df, batch_df, ["key"]))
    ) == [[4], [None, None, 2, 3, 3], [2]]


def test_bitmap_collisions_do_not_drop_batch_rows_or_existing_matches(spark):
    splits = split_merge_candidates(spark.range(40), spark.range(500), ["id"], words=1)
    conflict_free_ids, candidate_ids, existing_ids = map(values, splits)
    assert conflict_free_ids and sorted(conflict_free_ids + candidate_ids) == list(
        range(500)
    )
    assert candidate_ids[:40] == existing_ids == list(range(40))


@pytest.mark.parametrize(
    "options", [LoadOptions(), LoadOptions(on_conflict=OnConflict.UPDATE)]
)
def test_large_batches_deduplicate_orders_by_conflict_policy(
    spark, layers, monkeypatch, options
):
    def stage_orders(*versions):
        rows = [
            order(key, update_ts=parse_ts(day), fetched_at=parse_ts(day))
            for key, day in versions
        ]
        table = layers.staging.table(tables.STG_ORDERS)
        staging.StagingRun(staging.ORDERS, table, options).take_all(
            feed(spark, "order_docs", rows)
        )
        return values(table.read(), "object_id", "update_ts", "id")

    monkeypatch.setattr(staging, "LARGE_BATCH", 1)
    first_result = stage_orders(
        ("a", "2024-02-01"), ("b", "2024-02-01"), ("b", "2024-02-02")
    )
    second_result = stage_orders(
        ("a", "2024-02-03"),
        ("c", "2024-02-03"),
        ("d", "2024-02-04"),
        ("d", "2024-02-04"),
    )
    expected_days = (
        [3, 2, 3, 4] if options.on_conflict is OnConflict.UPDATE else [1, 1, 3, 4]
    )
    assert [(key, update_ts.day) for key, update_ts, _ in second_result] == list(
        zip("abcd", expected_days)
    )
    ids = [row[2] for row in second_result]
    assert ids[:2] == [row[2] for row in first_result] and len(set(ids) - {None}) == 4


def test_batch_is_partitioned_by_outcome_without_sorting(spark, layers):
    table = layers.staging.table(TableSpec("unsorted_numbers", "id bigint"))
    table.append(
        spark.range(10).selectExpr("id", "if(id % 2 = 0, 'even', NULL) AS reason")
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(5)
    )
    plans = [
        executions.apply(index).physicalPlanDescription()
        for index in range(executions.size())
    ]
    [plan] = [plan for plan in plans if "unsorted_numbers/batch=" in plan]
    assert "Sort" not in plan
    assert (
        values(table.read(), "id") == [1, 3, 5, 7, 9] and table.rejected().count() == 5
    )


def test_only_invalid_rows_retain_raw_record_after_parsing(spark):
    source_df = feed(
        spark, "delivery_feed", [delivery("sound"), delivery("faulty", tip_sum="lots")]
    )
    parsed_df = staging.DELIVERIES.parsed(source_df)
    assert values(parsed_df, "order_id", "raw.order_id") == [
        ("faulty", "faulty"),
        ("sound", None),
    ]
    assert values(staging.DELIVERIES.eligible(parsed_df), "order_id") == ["sound"]
    assert values(staging.DELIVERIES.rejects(parsed_df), "reason") == ["tip_sum"]


def test_running_totals_evaluate_each_new_fact_once(spark, layers):
    facts = layers.warehouse.table(TableSpec("facts", "id bigint"))
    totals = layers.marts.table(
        TableSpec("totals", "payee bigint, amount bigint", key=("payee",))
    )
    lookup_count = spark.sparkContext.accumulator(0)
    payee_udf = udf(lambda fact_id: lookup_count.add(1) or fact_id % 2, "bigint")

    def compute_contributions(df):
        return df.select(
            payee_udf.asNondeterministic()("id").alias("payee"),
            col("id").alias("amount"),
        )

    for start in (0, 4):
        facts.append(spark.range(start, start + 4, numPartitions=1))
        followers._update_totals(
            totals, facts, compute_contributions, [F.sum("amount").alias("amount")]
        )
    assert values(totals.published()) == [(0, 12), (1, 16)] and lookup_count.value == 8


def test_initial_load_parses_each_line_once_and_cleans_up_temp_files(spark, layers):
    # The users and the truncated line are synthetic.
    lines_df = feed(
        spark, "user_export", [user("u1"), user("u2"), user("u3") | {"doc": '{"_id":'}]
    )
    read_count = spark.sparkContext.accumulator(0)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    counting_udf = udf(
        lambda line: read_count.add(1) or line, "string"
    ).asNondeterministic()
    paths_before = set(checkpoint_dir.glob("tiffin-*"))
    table = staging.stage(
        staging.USERS, lines_df.withColumn("doc", counting_udf("doc")), layers.staging
    ).table
    assert (
        read_count.value == 3 and set(checkpoint_dir.glob("tiffin-*")) == paths_before
    )
    assert values(table.read(), "object_id") == ["u1", "u2"]
    assert values(table.rejected().select(get_json_object("record", "$.doc"))) == [
        '{"_id":'
    ]


def test_hex_keys_compress_below_60_percent_of_original_size(spark, layers):
    table = layers.staging.table(TableSpec("keys", "key string"))
    table.append(
        spark.range(50_000, numPartitions=1).selectExpr("md5(string(id)) AS key")
    )
    [file] = table.read().inputFiles()
    column = pq.read_metadata(file.removeprefix("file:")).row_group(0).column(0)
    assert column.total_compressed_size < 0.6 * column.total_uncompressed_size


def generate_incompressible_text(seed: int) -> str:
    """Return 100,000 random hex characters as a synthetic, hard-to-compress payload."""
    return Random(seed).randbytes(50_000).hex()


def test_sales_get_sequential_ids_without_shuffling_payloads(spark, layers):
    keys = (30, 10, 40, 20)
    events = [
        make_transaction(
            key,
            "o1",
            [
                make_payment(product_name=generate_incompressible_text(key)),
                make_payment(),
            ],
        )
        for key in keys
    ]
    staging.stage(staging.EVENTS, feed(spark, "bonus_outbox", events), layers.staging)
    sales_load = warehouse.SalesLoad(layers.staging, layers.warehouse)
    assert measure_shuffle_bytes(spark, sales_load.run) < len(
        generate_incompressible_text(0)
    )
    lines = [(key, line_no) for key in sorted(keys) for line_no in (1, 2)]
    expected = [(row_id, *line) for row_id, line in enumerate(lines, 1)]
    assert values(sales_load.table.pending(), "id", "event_id", "line_no") == expected


@pytest.mark.parametrize("numbers", [[], [7], [*range(-90, 90), 2**62, 2**62 + 1]])
def test_consecutive_ids_follow_sort_columns(wide_spark, numbers):
    sorted_rows = [(number, letter) for number in numbers for letter in "ab"]
    df = make_df(
        wide_spark,
        "number bigint, letter string",
        Random(1).sample(sorted_rows, len(sorted_rows)),
    )
    result_df = assign_consecutive_ids(df, after=10, by=("number", "letter"))
    assert values(result_df) == [
        (*row, row_id) for row_id, row in enumerate(sorted_rows, 11)
    ]


def test_document_is_not_shuffled_as_both_raw_line_and_payload(spark, layers):
    lines_df = feed(
        spark,
        "user_export",
        [
            user(f"u{index}", note=generate_incompressible_text(index))
            for index in range(10)
        ],
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: staging.stage(staging.USERS, lines_df, layers.staging)
    )
    assert shuffle_bytes < 1.5 * 10 * len(generate_incompressible_text(0))
    assert layers.staging.table(tables.STG_USERS).read().count() == 10


@pytest.mark.parametrize(
    ("options", "winner"),
    [(LoadOptions(), "zoe"), (LoadOptions(on_conflict=OnConflict.UPDATE), "ann")],
)
def test_document_deduplication_breaks_ties_by_raw_line(spark, layers, options, winner):
    # The users and the truncated line are synthetic. A leading space sorts the greater payload's line first.
    indented_user = user(login="zoe") | {"doc": " " + user(login="zoe")["doc"]}
    lines = [
        user(),
        indented_user,
        indented_user,
        user("u2", "bob"),
        user() | {"doc": '{"_id":'},
    ]
    table = staging.stage(
        staging.USERS, feed(spark, "user_export", lines), layers.staging, options
    ).table
    logins_df = table.read().select(
        "object_id", get_json_object("object_value", "$.login")
    )
    assert (
        values(logins_df) == [("u1", winner), ("u2", "bob")]
        and table.rejected().count() == 1
    )


def test_deliveries_join_small_courier_table_without_shuffle(
    wide_spark, root, monkeypatch
):
    layers = tables.open_layers(wide_spark, root)
    staging.stage(
        staging.COURIERS, feed(wide_spark, "courier_feed", [courier()]), layers.staging
    )
    staging.stage(
        staging.DELIVERIES,
        feed(wide_spark, "delivery_feed", [delivery("o1")]),
        layers.staging,
    )
    warehouse.load_warehouse(
        layers.staging, layers.warehouse, warehouse.DeliveriesLoad.parents
    )
    deliveries_load = warehouse.DeliveriesLoad(layers.staging, layers.warehouse)
    assert measure_shuffle_bytes(wide_spark, deliveries_load.run) == 0
    assert values(deliveries_load.table.read(), "order_id") == ["o1"]

    monkeypatch.setattr("tiffin.storage.table.SMALL_PARENT", 0)
    large_couriers_df = layers.warehouse.table(tables.COURIERS).read_as_parent()
    assert "Broadcast" not in get_executed_plan(
        wide_spark.range(3).join(large_couriers_df, "id", "left")
    )
