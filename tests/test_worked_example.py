"""Test audits and reports against hand-calculated results for a small, synthetic month of data.

Order o1 is valid, but its payment event is resent after settlement. Order o2 is paid with bonus points and
later cancelled. Order o3 belongs to a user whose login was reassigned. Courier c2 is a late-arriving
dimension record and has no tips.
"""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import (
    parse_ts,
    courier,
    delivery,
    order,
    make_payment,
    restaurant,
    make_transaction,
    user,
    values,
    write_feeds,
)
from tiffin.catalog import JOBS

EXPECTED = {
    "check_not_null": [
        "restaurant_docs|restaurant_name|r2|1",
        "bonus_users|order_user_id|2|1",
    ],
    "check_unique": [
        "order_docs.object_id|o2|2|2",
        "restaurant_docs.object_id|r1|2|2",
        "stg_users.login|ann|2|2",
    ],
    "check_ranges": ["product_price|r2|1"],
    "check_foreign_keys": ["order_user|u2|1", "product_restaurant|r2|1"],
    "check_mart_rows": ["courier|c2|null_amount|1"],
    "conform_columns": [
        "Corner Pot|p1|100|0|",
        "Corner Pot|p2|50|0|",
        "Corner Pot|p1|120|0|",
        "None|p9|-1|0|",
    ],
    "payload_field_profile": [
        f"bonus_transaction|{field}|3|01-05 12:00|02-15 00:00"
        for field in (
            "user_id|string",
            "order_id|string",
            "order_date|string",
            "product_payments|array",
        )
    ],
    "cursor_loss_audit": [
        *[f"order_docs|{days}|4|0" for days in (0, 1, 7, 30)],
        *[f"restaurant_docs|{days}|3|0" for days in (0, 1, 7, 30)],
        *[f"delivery_feed|{days}|3|0" for days in (1, 7, 30)],
        "delivery_feed|0|3|1",
    ],
    "settlement_late_adjustments": ["r1|2024-02-10|1|150|300|150"],
    "ledger_late_adjustments": ["c2|2024-01-01|1|150|0|142.5"],
    "unsettled_orders": ["o3|r1|not_loaded|0"],
    "cancelled_after_close": ["o2|r1|01-05 12:00|01-20 00:00|1|50|-12.5"],
    "resent_payment_events": ["3|o1|2|1|200|True"],
    "order_amount_reconciliation": [
        "o1|CLOSED|200|400|200|mismatch",
        "o2|CANCELLED|0|50|2000|mismatch",
        "o3|CLOSED|0|None|None|incomplete",
        "o9|None|None|None|1000|incomplete",
    ],
    "tiered_reward": ["o1|5|200|200|200", "o2|3|2000|150|100", "o9|4|1000|150|150"],
    "courier_tariff_comparison": [
        "c1|2024-01-01|2|4|350|300|300",
        "c2|2024-01-01|1|4|150|150|150",
    ],
    "courier_shifts": [
        "c1|01-15 12:40|01-15 13:30|2|2|20",
        "c2|01-16 12:30|01-16 12:30|1|1|0",
    ],
    "courier_rolling_rating": ["c1|2024-01-15|2|2|4|2", "c2|2024-01-16|1|1|4|2"],
    "monthly_platform_margin": ["2024-01-01|450|112.5|3|20|494|-361.5"],
    "restaurant_settlement_backfill": [
        "r1|2024-01-10|1|1|50|50|0|12.5|-12.5|False",
        "r1|2024-02-10|2|1|400|0|20|100|300|True",
    ],
    "settlement_carry_forward": [
        "r1|2024-01-10|-12.5|0|0|12.5",
        "r1|2024-02-10|300|12.5|287.5|0",
    ],
    "bonus_balances": [
        "1|u1|01-05 12:00|0|50|-50|True",
        "2|u1|01-15 12:00|10|0|-40|False",
        "3|u1|02-15 00:00|10|0|-30|False",
    ],
    "loyalty_member_ranks": ["1|u1|400|1|Bronze|1|1000"],
    "customer_cohorts": ["2024-01-01|0|1|1|1|1", "2024-02-01|0|1|1|1|1"],
    "account_clusters": ["u1|u1|2|1", "u2|u1|2|1"],
    "sales_star_extract": [
        "1|1|o2|2024-01-05|CLOSED|ann|Corner Pot|Dish p2|1|50|Kim|01-15 13:30",
        "2|1|o1|2024-01-15|CLOSED|ann|Corner Pot|Dish p1|2|200|Kim|01-15 12:40",
        "3|1|o1|2024-01-15|CLOSED|ann|Corner Pot|Dish p1|2|200|Kim|01-15 12:40",
    ],
    "sales_rollup": [
        "day|r1|2024-01-01|2024-01-05|1|1|1|50|50|0",
        "day|r1|2024-01-01|2024-01-15|2|1|1|400|0|20",
        "month|r1|2024-01-01|None|3|2|1|450|50|20",
        "restaurant|r1|None|None|3|2|1|450|50|20",
        "all|None|None|None|3|2|1|450|50|20",
    ],
    "top_products_per_restaurant": ["r1|1|p1|4|400|0.888889", "r1|2|p2|1|50|0.111111"],
    "order_stage_durations": ["r1|OPEN|CLOSED|1|1800|1800"],
    "restaurant_delivery_times": [
        "r1|2024-01-01|2|40|70|1|4",
        "None|2024-01-01|1|30|30|0|4",
    ],
    "daily_peak_open_orders": [
        "2024-01-15|2|2|01-15 12:20",
        "2024-01-16|1|1|01-16 12:00",
    ],
    "menu_changes": [
        "r1|01-01 00:00|p1|changed|Dish p1|Dish p1|100|120",
        "r1|01-01 00:00|p2|removed|Dish p2|None|50|None",
    ],
    "sales_at_menu_price": [
        "1|1|p2|06-01 00:00|1|50|50|0",
        "2|1|p1|01-01 00:00|2|100|120|-40",
        "3|1|p1|01-01 00:00|2|100|120|-40",
    ],
}


@pytest.fixture(scope="module")
def month(spark, tmp_path_factory) -> str:
    status_history = [
        {"status": "OPEN", "ts": parse_ts("2024-01-15 12:00")},
        {"status": "CLOSED", "ts": parse_ts("2024-01-15 12:30")},
    ]
    cancellation = {
        "final_status": "CANCELLED",
        "update_ts": parse_ts("2024-01-20"),
        "fetched_at": parse_ts("2024-01-20"),
    }
    payment_event = make_transaction(
        2, "o1", [make_payment(quantity=2, bonus_grant=10)]
    )
    slow_delivery_fields = {
        "order_ts": "2024-01-15 12:20:00",
        "rate": "3",
        "order_sum": "2000",
        "fetched_at": parse_ts("2024-01-18"),
    }
    no_tip_fields = {
        "order_ts": "2024-01-16 12:00:00",
        "courier_id": "c2",
        "rate": "4",
        "tip_sum": None,
    }
    return write_feeds(
        tmp_path_factory.mktemp("month"),
        user_export=[user("u1", updated="2023-01-02"), user("u2")],
        restaurant_docs=[
            restaurant("r1", "2023-06-01", p1=100, p2=50),
            restaurant("r1", "2024-01-01", p1=120),
            restaurant("r2", name=None, p9=-1),
        ],
        courier_feed=[courier(), courier("c2", "Lee", "2024-03-01")],
        order_docs=[
            order(
                "o1",
                order_items=[{"id": "p1", "price": Decimal(100), "quantity": 2}],
                statuses=status_history,
            ),
            order("o2", "2024-01-05 12:00:00"),
            order("o2", "2024-01-05 12:00:00", **cancellation),
            order("o3", "2024-02-01 12:00:00", order_user={"id": "u2"}),
        ],
        bonus_outbox=[
            make_transaction(
                1,
                "o2",
                [make_payment("p2", price=50, bonus_payment=50)],
                "2024-01-05 12:00:00",
            ),
            payment_event,
            (3, parse_ts("2024-02-15"), *payment_event[2:]),
        ],
        delivery_feed=[
            delivery(
                "o1", order_ts="2024-01-15 12:00:00", order_sum="200", tip_sum="20"
            ),
            delivery("o2", "2024-01-15 13:30:00", **slow_delivery_fields),
            delivery("o9", "2024-01-16 12:30:00", **no_tip_fields),
        ],
        bonus_users=[(1, "u1"), (2, None)],
        bonus_ranks=[
            (1, "Bronze", Decimal(1), Decimal(0)),
            (2, "Gold", Decimal(5), Decimal(1000)),
        ],
    )


def spelled(value) -> str:
    if isinstance(value, datetime):
        return f"{value:%m-%d %H:%M}"
    return f"{float(value):g}" if isinstance(value, (Decimal, float)) else str(value)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, month, name):
    rows = ["|".join(map(spelled, row)) for row in JOBS[name](spark, month).collect()]
    assert sorted(rows) == sorted(EXPECTED[name])


def test_frequent_product_sets_require_minimum_support_of_five_baskets(spark, tmp_path):
    baskets = ["abc", "abc", "abc", "abc", "aab", "c"]
    orders = [
        order(f"o{index}", order_items=[{"id": item} for item in basket])
        for index, basket in enumerate(baskets)
    ]
    itemsets = JOBS["frequent_product_sets"](
        spark, write_feeds(tmp_path, order_docs=orders)
    )
    assert values(itemsets) == [("r1", "a,b", 2, 5, 6)]
