"""Multi-run tests of the dimension, fact and mart loads, with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    parse_ts,
    courier,
    delivery,
    feed,
    order,
    make_payment,
    restaurant,
    make_transaction,
    user,
    values,
)
from tiffin.audits.loads import payout_control_totals, quarantine_summary
from tiffin.operators.constraints import ConstraintViolation
from tiffin.plans import marts, runs, staging, tables, upkeep, warehouse
from tiffin.plans.options import DEFAULT_OPTIONS, LoadOptions
from tiffin.plans.replays import SimulatedLoadFailure, FailingProgressLog
from tiffin.plans.tables import open_layers
from tiffin.plans.views import open_views


@pytest.fixture
def load(spark, root):
    """Provide a function that stages the given feeds, loads the warehouse and returns a table accessor."""

    def run_load(options=DEFAULT_OPTIONS, **rows):
        layers = open_layers(spark, root)
        sources = {name: feed(spark, name, rows[name]) for name in rows}
        staging.stage_all(
            sources,
            layers.staging,
            [entry for entry in staging.LOADS if entry.feed in rows],
            options,
        )
        warehouse.load_warehouse(layers.staging, layers.warehouse, options=options)
        return layers.warehouse.table

    return run_load


@pytest.fixture(scope="module")
def loaded_root(spark, messy_feeds, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("loaded"))
    runs.run_month_end(spark, messy_feeds, root)
    return root


def test_delivery_stays_pending_until_courier_arrives_and_loads_once(load):
    get_table = load(
        delivery_feed=[
            delivery("o1", "2024-01-15 12:00:00.1"),
            delivery("o2", "2024-01-15 12:00:00.9"),
        ]
    )
    assert values(get_table(tables.DELIVERIES).pending(), "waiting_for") == [
        "courier_id",
        "courier_id",
    ]
    load(courier_feed=[courier()])
    get_table = load(
        courier_feed=[courier("c1", "Renamed", "2022-01-01"), courier("a2", "Lee")]
    )

    assert values(get_table(tables.DELIVERIES).read(), "order_id") == ["o1", "o2"]
    assert values(get_table(tables.DELIVERIES).pending()) == []
    assert [
        name
        for _, name in values(get_table(tables.COURIERS).read(), "id", "courier_name")
    ] == ["Kim", "Lee"]
    assert values(get_table(tables.CALENDAR).read(), "special_mark", "ts") == [
        (1, parse_ts("2024-01-15 12:00:00"))
    ]


def test_calendar_loads_out_of_order_timestamps_and_tracks_cursor_per_role(load):
    load(order_docs=[order("o1", "2024-01-01 23:00:00")])
    late_order = order("o3", "2023-06-01 09:00:00", update_ts=parse_ts("2024-01-03"))
    calendar = load(
        order_docs=[order("o2", "2024-01-02"), late_order],
        delivery_feed=[delivery("o1", "2024-01-01 22:00:00")],
    )(tables.CALENDAR)
    assert values(calendar.read(), "time") == [
        "00:00:00.000000",
        "09:00:00.000000",
        "22:00:00.000000",
        "23:00:00.000000",
    ]
    assert calendar.progress.cursors == {
        "order_ts": parse_ts("2024-01-02"),
        "delivery_ts": parse_ts("2024-01-01 22:00"),
        "stg_orders": 2,
        "stg_deliveries": 1,
    }


def test_login_keeps_surrogate_key_when_reassigned_to_another_user(load):
    [original_id] = values(load(user_export=[user("u1")])(tables.USERS).read(), "id")
    load(user_export=[user("u2", updated="2023-02-01")])
    users = load(user_export=[user("u3", None, "2023-03-01")])(tables.USERS)
    assert values(users.read(), "id", "user_id") == [(original_id, "u2")]
    assert values(users.rejected(), "reason") == ["login_clash", "missing_user_login"]


@pytest.mark.parametrize(
    ("on_conflict", "name", "status", "versions"),
    [
        ("ignore", "Corner Pot", "OPEN", ["2023-01-01", "2023-01-01"]),
        ("update", "Renamed", "CLOSED", ["2023-01-01", "2024-02-01"]),
    ],
)
def test_newer_versions_are_applied_only_in_update_mode(
    load, on_conflict, name, status, versions
):
    options = LoadOptions(on_conflict=on_conflict)
    pending_order = order("o2", order_user={"id": "u2"}, final_status="OPEN")
    get_table = load(
        options,
        restaurant_docs=[restaurant(p1=100)],
        user_export=[user()],
        order_docs=[order("o1", final_status="OPEN"), pending_order],
    )
    [restaurant_id], [order_id] = (
        values(get_table(spec).read(), "id")
        for spec in (tables.RESTAURANTS, tables.ORDERS)
    )

    closed_fields = {"final_status": "CLOSED", "update_ts": parse_ts("2024-02-01")}
    get_table = load(
        options,
        restaurant_docs=[restaurant(updated="2024-02-01", name="Renamed", p1=120)],
        user_export=[
            user("u1", "ann-new", "2024-02-01"),
            user("u2", "bo", "2024-02-01"),
        ],
        order_docs=[order("o1") | closed_fields, pending_order | closed_fields],
        bonus_outbox=[
            make_transaction(1, "o1", [make_payment()], "2022-06-01 00:00:00"),
            make_transaction(2, "o1", [make_payment()], "2024-02-01 00:00:00"),
        ],
    )
    assert values(get_table(tables.RESTAURANTS).read(), "id", "restaurant_name") == [
        (restaurant_id, name)
    ]
    assert values(get_table(tables.ORDERS).read(), "order_key", "order_status") == [
        ("o1", status),
        ("o2", status),
    ]
    assert values(
        get_table(tables.SALES).read(), "order_id", "product_active_from"
    ) == [(order_id, parse_ts(active_from)) for active_from in versions]


def test_fail_mode_writes_no_table(load, layers):
    with pytest.raises(ConstraintViolation, match="negative_price"):
        load(
            LoadOptions(on_violation="fail"),
            courier_feed=[courier()],
            bonus_outbox=[make_transaction(1, "o1", [make_payment(price=-1)])],
        )
    assert layers.warehouse.folder.find("*/batch=*") == []


def test_ledger_covers_full_previous_month_and_excludes_other_years(load, layers):
    cases = [
        ("2024-02-05 10:00:00", "3", "2000", "10"),
        ("2024-02-20 10:00:00", "4", "3000", "0"),
        ("2024-02-29 23:59:59.9", "5", "3000", "50"),
    ]
    deliveries = [
        delivery(ts, ts, rate=rate, order_sum=amount, tip_sum=tip)
        for ts, rate, amount, tip in cases
    ]
    load(
        courier_feed=[courier()],
        delivery_feed=[
            *deliveries,
            delivery("old", "2023-02-20 10:00:00"),
            delivery("january"),
        ],
    )
    for run_time in ("2024-02-10", "2024-03-10", "2024-03-10"):
        ledger = marts.load_courier_ledger(
            layers.warehouse, layers.marts, parse_ts(run_time)
        )
    assert values(
        ledger.published().drop("courier_id", "courier_key", "courier_name")
    ) == [
        (2024, 1, 1, 1000, 5, 250, 200, 0, 190),
        (2024, 2, 3, 8000, 4, 2000, 660, 60, 684),
    ]

    ledger = marts.load_courier_ledger(
        layers.warehouse,
        layers.marts,
        parse_ts("2024-03-10"),
        since=parse_ts("2024-02-10"),
    )
    assert values(ledger.read(), "settlement_month", "orders_count") == [(1, 1), (2, 2)]
    assert marts.rebuild_courier_ledger(
        open_layers(layers.marts.spark).warehouse, layers.marts
    ).is_empty


def test_invalid_ledger_row_is_quarantined_or_fails_load(load, layers):
    load(
        courier_feed=[courier("c1", "x" * 256)],
        delivery_feed=[delivery("o1", tip_sum=None)],
    )
    with pytest.raises(ConstraintViolation):
        marts.load_courier_ledger(
            layers.warehouse, layers.marts, parse_ts("2024-02-10"), on_violation="fail"
        )
    assert layers.marts.folder.find("*") == []
    for _ in range(2):
        ledger = marts.load_courier_ledger(
            layers.warehouse, layers.marts, parse_ts("2024-02-10")
        )
    assert ledger.is_empty and values(ledger.rejected(), "reason") == [
        "name_too_long,null_amount"
    ]


def test_settlement_period_starts_at_cutoff_of_previous_settlement_date(load, layers):
    lines = [
        make_payment(quantity=2, bonus_payment=20, bonus_grant=5),
        make_payment(price=300, bonus_grant=15),
    ]
    load(
        restaurant_docs=[restaurant(p1=100)],
        user_export=[user()],
        order_docs=[
            order("o1"),
            order("o2", final_status="CANCELLED"),
            order("o3", "2024-02-10 08:30:01"),
        ],
        bonus_outbox=[
            make_transaction(1, "o1", lines),
            make_transaction(2, "o2", lines),
            make_transaction(3, "o3", [make_payment(price=0.02)]),
        ],
    )
    for run_time in ("2024-02-10 08:30", "2024-03-10 08:30", "2024-03-10 09:00"):
        report = marts.load_restaurant_settlement(
            layers.warehouse, layers.marts, parse_ts(run_time)
        )
    assert values(
        report.published().drop("restaurant_id", "restaurant_key", "restaurant_name")
    ) == [
        (date(2024, 2, 10), 2, 500, 20, 20, 125, 355),
        (date(2024, 3, 10), 1, Decimal("0.02"), 0, 0, Decimal("0.01"), Decimal("0.02")),
    ]
    report = marts.load_restaurant_settlement(
        layers.warehouse,
        layers.marts,
        parse_ts("2024-02-10 08:30"),
        distinct_orders=True,
    )
    assert values(report.read(), "orders_count") == [1, 1]


FOREIGN_KEYS = [
    (
        tables.PRODUCTS,
        ("restaurant_id", "restaurant_key"),
        tables.RESTAURANTS,
        ("id", "restaurant_id"),
    ),
    (
        tables.ORDERS,
        ("restaurant_id", "restaurant_key"),
        tables.RESTAURANTS,
        ("id", "restaurant_id"),
    ),
    (tables.ORDERS, ("user_id", "user_key"), tables.USERS, ("id", "user_id")),
    (
        tables.ORDERS,
        ("timestamp_id", "order_ts", "0"),
        tables.CALENDAR,
        ("id", "ts", "special_mark"),
    ),
    (
        tables.DELIVERIES,
        ("delivery_ts_id", "delivery_ts", "1"),
        tables.CALENDAR,
        ("id", "ts", "special_mark"),
    ),
    (
        tables.DELIVERIES,
        ("courier_id", "courier_key"),
        tables.COURIERS,
        ("id", "courier_id"),
    ),
    (tables.SALES, ("order_id", "order_key"), tables.ORDERS, ("id", "order_key")),
    (
        tables.SALES,
        ("product_id", "product_key", "product_active_from"),
        tables.PRODUCTS,
        ("id", "product_id", "active_from"),
    ),
]


@pytest.mark.parametrize(("child", "reference", "parent", "identity"), FOREIGN_KEYS)
def test_foreign_keys_reference_correct_parent_rows(
    spark, loaded_root, child, reference, parent, identity
):
    get_table = open_layers(spark, loaded_root).warehouse.table
    child_keys = set(get_table(child).read().selectExpr(*reference).collect())
    assert child_keys and child_keys <= set(
        get_table(parent).read().selectExpr(*identity).collect()
    )


def test_sales_ids_are_ordered_by_event_id_and_line_number(spark, loaded_root):
    lines = values(
        open_layers(spark, loaded_root).warehouse.table(tables.SALES).read(),
        "event_id",
        "line_no",
        "id",
    )
    assert lines == sorted(lines, key=lambda line: line[2])


@pytest.mark.parametrize(
    "view",
    [
        "restaurants",
        "users",
        "couriers",
        "products",
        "orders",
        "deliveries",
        "sales",
        "named_sales",
        "payment_lines",
    ],
)
def test_stored_and_derived_views_match(spark, messy_feeds, loaded_root, view):
    derived, stored = (
        getattr(open_views(spark, messy_feeds, root), view)()
        for root in (None, loaded_root)
    )
    assert values(derived) and values(stored, *derived.columns) == values(derived)


def test_month_end_rerun_and_compaction_leave_tables_unchanged(
    spark, messy_feeds, loaded_root
):
    def snapshot_tables():
        all_tables = [
            table
            for layer in open_layers(spark, loaded_root)
            for table in layer.tables()
        ]
        return [
            [
                values(df.drop("load_batch"))
                for df in (t.read(), t.pending(), t.rejected())
            ]
            for t in all_tables
        ]

    before = snapshot_tables()
    assert len(before) == 18
    runs.run_month_end(spark, messy_feeds, loaded_root)
    upkeep.compact(open_layers(spark, loaded_root))
    assert snapshot_tables() == before


def test_quarantine_summary_counts_rows_by_cause(spark, root, load):
    load(
        delivery_feed=[
            delivery("o1"),
            delivery("o2", rate=None),
            delivery("o3", rate=None, address=None),
        ]
    )
    assert values(quarantine_summary(spark, "unused", root)) == [
        ("fact_deliveries", "pending", "courier_id", 1),
        ("stg_deliveries", "rejected", "address", 1),
        ("stg_deliveries", "rejected", "rate", 2),
    ]


def test_fact_loaded_after_settlement_unbalances_control_totals(
    spark, root, layers, load
):
    load(courier_feed=[courier()], delivery_feed=[delivery("o1")])
    marts.settle_month(layers.warehouse, layers.marts, runs.DEFAULT_RUN_TIME)
    load(delivery_feed=[delivery("o2", "2024-01-20 10:00:00")])
    totals = payout_control_totals(spark, "unused", root)
    assert values(totals, "payee_type", "fact_sum", "paid_sum", "balanced") == [
        ("courier", 2000, 1000, False),
        ("restaurant", 0, 0, True),
    ]


def test_fact_load_requires_up_to_date_calendar(spark, layers):
    staging_snapshot = layers.staging.frozen()
    assert staging_snapshot.table(tables.STG_DELIVERIES).is_empty
    staging.stage(
        staging.DELIVERIES,
        feed(spark, "delivery_feed", [delivery("o1")]),
        layers.staging,
    )
    assert staging_snapshot.table(tables.STG_DELIVERIES).is_empty
    with pytest.raises(RuntimeError, match="dim_timestamps"):
        warehouse.DeliveriesLoad(layers.staging, layers.warehouse).run()


def test_retrying_failed_sales_load_does_not_duplicate_loaded_rejected_or_pending_rows(
    spark, layers, load
):
    load(
        restaurant_docs=[restaurant(p1=100)],
        user_export=[user()],
        order_docs=[order("o1")],
    )
    events = [
        make_transaction(
            1, "o1", [make_payment(), make_payment(price=-1), make_payment("unknown")]
        )
    ]
    staging.stage(staging.EVENTS, feed(spark, "bonus_outbox", events), layers.staging)
    layers.warehouse.progress = FailingProgressLog(spark, layers.warehouse.folder)
    with pytest.raises(SimulatedLoadFailure):
        warehouse.SalesLoad(layers.staging, layers.warehouse).run()

    sales = load()(tables.SALES)
    assert [df.count() for df in (sales.read(), sales.rejected(), sales.pending())] == [
        1,
        1,
        1,
    ]
    assert load()(tables.SALES).progress == sales.progress
