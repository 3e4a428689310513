"""Test incremental staging loads across multiple runs."""

import json
from datetime import timedelta

import pytest

from tests.support import (
    assert_same_rows,
    parse_ts,
    courier,
    run_sql_definition,
    delivery,
    feed,
    make_df,
    order,
    user,
    values,
)
from tiffin.operators.constraints import ConstraintViolation
from tiffin.plans import intake, staging, tables
from tiffin.plans.options import LoadOptions
from tiffin.plans.tables import open_layers
from tiffin.plans.views import StoredViews
from tiffin.sources.feeds import Feeds


@pytest.fixture
def stage(spark, root):
    """Provide a function that stages rows using only persisted state and returns the target table."""

    def run_load(load, rows, **options):
        layer = open_layers(spark, root).staging
        return staging.stage(
            load, feed(spark, load.feed, rows), layer, LoadOptions(**options)
        ).table

    return run_load


def test_rerun_and_empty_source_leave_progress_unchanged(
    spark, root, messy_feeds, empty_feeds
):
    def stage_and_get_progress(source_dir):
        return [
            run.table.progress
            for run in staging.stage_all(
                Feeds(spark, source_dir), open_layers(spark, root).staging
            )
        ]

    initial_progress = stage_and_get_progress(messy_feeds)
    assert all(progress.batch == 1 for progress in initial_progress)
    assert stage_and_get_progress(messy_feeds) == initial_progress
    assert stage_and_get_progress(empty_feeds) == initial_progress


def test_failed_load_does_not_block_other_loads(spark, layers):
    with pytest.raises(ExceptionGroup, match="stg_orders"):
        staging.stage_all(
            {"courier_feed": feed(spark, "courier_feed", [courier()])},
            layers.staging,
            [staging.ORDERS, staging.COURIERS],
        )
    assert values(layers.staging.table(tables.STG_COURIERS).read(), "courier_id") == [
        "c1"
    ]


@pytest.mark.parametrize(
    ("load", "kept"),
    [(staging.ORDERS, "first_orders"), (staging.RESTAURANTS, "first_restaurants")],
)
def test_payload_round_trip_is_lossless(spark, layers, messy_feeds, load, kept):
    feeds = Feeds(spark, messy_feeds)
    staging.stage(load, feeds[load.feed], layers.staging)
    columns = ["object_id", *load.payload]
    actual = (
        StoredViews(feeds, layers)
        .staged(load)
        .select(*columns)
        .toArrow()
        .sort_by("object_id")
    )
    assert (
        actual.to_pylist()
        == run_sql_definition(messy_feeds, kept)
        .select(columns)
        .sort_by("object_id")
        .to_pylist()
    )


def test_preserves_unknown_user_fields_and_their_types(stage):
    extra_fields = {
        "floor": None,
        "avoids": ["nuts", 3, 1.5, False],
        "settings": {"_id": "kept", "name": "O'Hara"},
        "": "Борщ",
    }
    [payload] = values(
        stage(staging.USERS, [user(**extra_fields)]).read(), "object_value"
    )
    assert json.loads(payload) == {"name": "Ann", "login": "ann", **extra_fields}


def test_source_id_gaps_do_not_cause_duplicate_loads(spark, layers):
    source_df = make_df(
        spark, "id int, whatever string", [(10, "a"), (20, "b"), (30, "c"), (40, None)]
    )
    staging.stage(staging.MEMBERS, source_df.filter("id <= 20"), layers.staging)
    for _ in range(2):
        members = staging.stage(staging.MEMBERS, source_df, layers.staging).table
    assert values(members.read(), "source_id", "order_user_id") == [
        (10, "a"),
        (20, "b"),
        (30, "c"),
    ]
    assert len(set(values(members.read(), "id"))) == 3
    assert values(members.rejected(), "reason") == ["missing_order_user_id"]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, ["first", "newer"]),
        ({"lookback": timedelta(days=1)}, ["first", "level", "newer"]),
        ({"follow": "arrival"}, ["first", "late", "level", "newer"]),
    ],
)
def test_cursor_options_control_loading_of_late_arriving_rows(stage, options, expected):
    first_row = delivery("first", "2024-01-15 12:00:00")
    stage(staging.DELIVERIES, [first_row], **options)
    event_times = {
        "level": "2024-01-15 12:00:00",
        "late": "2023-01-01 00:00:00",
        "newer": "2024-01-15 12:00:00.000001",
    }
    new_rows = [
        delivery(key, ts, fetched_at=parse_ts("2024-01-16"))
        for key, ts in event_times.items()
    ]
    assert (
        values(
            stage(staging.DELIVERIES, [first_row, *new_rows], **options).read(),
            "order_id",
        )
        == expected
    )


def test_cursor_advances_on_duplicate_key_and_never_regresses(stage):
    stage(staging.ORDERS, [order("o1", "2024-01-01")])
    table = stage(staging.ORDERS, [order("o1", "2024-01-05")])
    assert table.progress.cursors["update_ts"] == parse_ts("2024-01-05")
    table = stage(
        staging.ORDERS, [order("o2", "2024-01-04")], lookback=timedelta(days=9)
    )
    assert table.progress.cursors["update_ts"] == parse_ts("2024-01-05")
    assert values(table.read(), "object_id", "update_ts") == [
        ("o1", parse_ts("2024-01-01")),
        ("o2", parse_ts("2024-01-04")),
    ]


def test_backlog_is_fully_staged_while_latest_documents_are_limited(spark, stage):
    backlog = [
        order(f"o{i}", update_ts=parse_ts("2024-01-01") + timedelta(seconds=i))
        for i in range(1001)
    ]
    assert stage(staging.ORDERS, backlog).read().count() == 1001
    latest = values(
        intake.get_latest_documents(feed(spark, "order_docs", backlog), 1000),
        "place",
        "object_id",
    )
    assert (latest[0], latest[-1]) == ((1, "o1000"), (1000, "o1"))


def test_invalid_row_is_quarantined_once_with_raw_values(stage):
    invalid_row = delivery("o2", rate="4.5", tip_sum="lots")
    stage(staging.DELIVERIES, [delivery("o1"), invalid_row])
    table = stage(
        staging.DELIVERIES,
        [
            delivery("o1"),
            invalid_row,
            delivery("o3", "2024-02-01 00:00:00", address=None),
        ],
    )
    assert values(table.rejected(), "reason") == ["address", "rate,tip_sum"]
    assert json.loads(values(table.rejected(), "record")[0])["tip_sum"] == "lots"


def test_fail_mode_writes_nothing(stage, layers):
    with pytest.raises(ConstraintViolation):
        stage(staging.COURIERS, [courier(), courier("c2", None)], on_violation="fail")
    assert layers.staging.folder.find("*/batch=*") == []


def test_load_resumes_from_migrated_legacy_cursor(spark, layers, stage, empty_feeds):
    settings = [
        (1, "2024-01-10 00:00:00", "ordersystem_orders"),
        (2, "None", "delivery"),
        (3, "2023-05-05 10:00:00.5", "dm_orders"),
    ]
    cursor_table = intake.migrate_legacy_cursors(
        {
            **Feeds(spark, empty_feeds),
            "etl_settings": feed(spark, "etl_settings", settings),
        },
        layers.staging,
    )
    cursors = dict(values(cursor_table.read(), "job", "cursor_before"))
    assert (len(cursors), cursors["dm_orders"], cursors["delivery"]) == (
        5,
        parse_ts("2023-05-05 10:00:00.5"),
        parse_ts("2022-01-01"),
    )
    orders = stage(
        staging.ORDERS, [order("old", "2024-01-10"), order("new", "2024-01-11")]
    )
    assert values(orders.read(), "object_id") == ["new"]


def test_load_with_rejects_publishes_exactly_the_valid_deliveries(
    spark, root, layers, messy_feeds
):
    intake.load_with_rejects(spark, messy_feeds, root)
    validated = run_sql_definition(messy_feeds, "screened_deliveries")
    valid_rows = validated.filter(
        [not reasons for reasons in validated["reasons"].to_pylist()]
    )
    assert_same_rows(
        valid_rows, layers.staging.table(intake.VALID_DELIVERIES).published().toArrow()
    )
