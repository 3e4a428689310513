"""Test that streaming results are independent of micro-batch boundaries and batch replays."""

from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    parse_ts,
    run_sql_definition,
    delivery,
    feed,
    make_payment,
    make_transaction,
    values,
)
from tiffin.plans import runs, staging, tables
from tiffin.plans.tables import open_layers
from tiffin.sources.feeds import Feeds
from tiffin.streaming import followers, jobs
from tiffin.streaming.inbox import LandingZone


@pytest.fixture
def inbox(spark, tmp_path):
    for load in staging.LOADS:
        (tmp_path / "inbox" / load.feed).mkdir(parents=True)
    return LandingZone(spark, str(tmp_path / "inbox"))


def append_to_feed(landing_zone, feed_name, df):
    df.write.mode("append").parquet(f"{landing_zone.folder}/{feed_name}")


@pytest.mark.parametrize(
    ("job", "name", "spec", "expected"),
    [
        (jobs.stage_events, "bonus_outbox", tables.STG_EVENTS, "stg_bonus_events"),
        (jobs.track_orders, "order_docs", jobs.CURRENT_ORDERS, "stream_current_orders"),
        (
            jobs.track_hourly_sales,
            "bonus_outbox",
            jobs.HOURLY_SALES,
            "stream_hourly_sales",
        ),
    ],
)
def test_handles_out_of_order_rows(
    spark, inbox, layers, messy_feeds, job, name, spec, expected
):
    for batch_df in Feeds(spark, messy_feeds)[name].randomSplit(
        [1.0, 1.0, 1.0], seed=3
    ):
        append_to_feed(inbox, name, batch_df)
        job(inbox, layers).awaitTermination()
    [table] = [layer.table(spec) for layer in layers if not layer.table(spec).is_empty]
    assert_same_rows(
        table.published().toArrow(), run_sql_definition(messy_feeds, expected)
    )


@pytest.mark.parametrize(
    ("job", "names"),
    [
        (jobs.stage_events, ["bonus_outbox"]),
        (jobs.stage_deliveries, ["delivery_feed"]),
        (jobs.track_orders, ["order_docs"]),
        (jobs.track_menus, ["restaurant_docs"]),
        (jobs.track_sales, ["bonus_outbox"]),
        (jobs.track_courier_earnings, ["delivery_feed"]),
        (jobs.track_hourly_sales, ["bonus_outbox"]),
        (jobs.match_payments, ["delivery_feed", "bonus_outbox"]),
    ],
)
def test_batch_replay_after_restart_is_idempotent(
    spark, inbox, root, messy_feeds, job, names
):
    def run_and_read():
        layers = open_layers(spark, root)
        query = job(inbox, layers)
        query.awaitTermination()
        batch_ids = [
            progress.batchId
            for progress in query.recentProgress
            if "addBatch" in progress.durationMs
        ]
        assert batch_ids == [0]
        all_tables = [table for layer in layers for table in layer.tables()]
        return [
            values(df.drop("load_batch"))
            for table in all_tables
            for df in (table.read(), table.rejected())
        ]

    if job is jobs.track_sales:
        runs.build([tables.ORDERS, tables.PRODUCTS], spark, messy_feeds, root)
    for name in names:
        append_to_feed(inbox, name, Feeds(spark, messy_feeds)[name])
    before = run_and_read()
    # Delete the checkpoint commit files so the stream treats the batch as unfinished and replays it.
    for commit_file in Path(root).glob("*/streams/*/commits/*"):
        commit_file.unlink()
    assert run_and_read() == before


def test_resumed_stream_reads_only_new_files(spark, inbox, layers):
    for event_ids in ([1, 2, 3], [4]):
        append_to_feed(
            inbox,
            "bonus_outbox",
            feed(
                spark,
                "bonus_outbox",
                [make_transaction(n, "o1", [make_payment()]) for n in event_ids],
            ),
        )
        query = jobs.track_hourly_sales(inbox, layers)
        query.awaitTermination()
        assert query.lastProgress.numInputRows == len(event_ids)
    assert values(
        layers.marts.table(jobs.HOURLY_SALES).read(), "hour_start", "total_sum"
    ) == [(parse_ts("2024-01-15 12:00"), 400)]


def test_stream_matches_payments_and_deliveries_in_either_arrival_order(
    spark, inbox, layers
):
    def append_and_process(delivered_order_id: str, events: list) -> None:
        append_to_feed(
            inbox,
            "delivery_feed",
            feed(
                spark,
                "delivery_feed",
                [delivery(delivered_order_id, "2024-01-16 12:00:00")],
            ).coalesce(1),
        )
        append_to_feed(inbox, "bonus_outbox", feed(spark, "bonus_outbox", events))
        query.processAllAvailable()

    query = jobs.match_payments(
        LandingZone(spark, inbox.folder, interval="100 milliseconds"), layers
    )
    try:
        append_and_process("o1", [make_transaction(1, "o2", [make_payment()])])
        append_and_process(
            "o2",
            [
                make_transaction(2, "o1", [make_payment()]),
                make_transaction(3, "o1", [make_payment()], "2024-01-15 11:59:59"),
            ],
        )
    finally:
        query.stop()
    assert values(layers.marts.table(jobs.PAYMENT_MATCHES).published()) == [
        (1, "o2"),
        (2, "o1"),
    ]


@pytest.mark.parametrize("one_stream_per_feed", [True, False])
def test_earnings_matching_and_sales_streams_share_warehouse(
    spark, inbox, root, messy_feeds, one_stream_per_feed
):
    layers = runs.build([tables.ORDERS, tables.PRODUCTS], spark, messy_feeds, root)
    for name in ("delivery_feed", "bonus_outbox"):
        append_to_feed(inbox, name, Feeds(spark, messy_feeds)[name])
    if one_stream_per_feed:
        consumers = [
            followers.COURIER_EARNINGS,
            followers.PAYMENT_MATCHING,
            followers.SALES,
        ]
        queries = jobs.keep_current(inbox, layers, consumers)
    else:
        queries = [
            job(inbox, layers)
            for job in (
                jobs.track_courier_earnings,
                jobs.match_payments,
                jobs.track_sales,
            )
        ]
    for query in queries:
        query.awaitTermination()

    for spec, name, columns in (
        (
            followers.COURIER_TOTALS,
            "stream_courier_earnings",
            ["courier_id", "month_start", "deliveries"],
        ),
        (
            followers.RESTAURANT_TOTALS,
            "stream_product_sales",
            ["restaurant_key", "line_count", "total_sum"],
        ),
    ):
        assert_same_rows(
            layers.marts.table(spec).read().toArrow(),
            run_sql_definition(messy_feeds, name).select(columns),
        )
    payment_counts = run_sql_definition(messy_feeds, "stream_payment_delivery_match")[
        "payment_count"
    ].to_pylist()
    assert (
        layers.marts.table(followers.PAYMENT_MATCHES).read().count()
        == sum(payment_counts)
        > 0
    )
