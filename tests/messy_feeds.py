"""Generate small random feeds with a wide range of frequent data quality problems.

Keys and timestamps are drawn from small pools so that they collide and land exactly on the jobs'
boundary conditions. All data, including the truncated and malformed text, is synthetic.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support import parse_ts, write_feeds

TIMESTAMPS = [
    parse_ts(text)
    for text in (
        "2023-03-12 02:30:00.5",
        "2023-09-30 23:59:59.999999",
        "2023-10-01",
        "2023-11-05 01:30:00",
        "2023-12-31 23:00:00",
        "2024-01-01",
        "2024-01-10 08:30:00",
        "2024-01-10 08:30:00.4",
        "2024-01-10 08:30:01",
        "2024-01-20 13:00:00",
        "2024-01-31 23:59:59.999999",
        "2024-02-10 08:30:00",
        "2024-02-29 12:00:00",
        "2024-03-10 02:15:00",
    )
]
EDGE_CASE_TIMESTAMPS = [
    None,
    *map(
        parse_ts,
        (
            "1969-12-31 23:59:59.5",
            "2021-06-01",
            "2022-01-01",
            "2099-12-31",
            "2200-01-01",
            "2500-01-01",
        ),
    ),
]
POLL_TIMES = [
    parse_ts(text)
    for text in (
        "2023-05-01",
        "2023-10-01",
        "2023-12-31 01:00",
        "2024-01-01",
        "2024-02-10 08:30",
        "2024-04-01",
    )
]
DELAYS = [
    timedelta(minutes=minutes)
    for minutes in (0, 20, 45, 60, 120, 121, 24 * 60, 24 * 60 + 1, -5)
]
EDGE_CASE_NAMES = [
    None,
    "",
    " padded ",
    'O\'Hara "Jr" \\',
    "Борщ (menu)",
    "x" * 256,
    "\U0001f35c" * 255,
    "two\nlines",
]
EDGE_CASE_TIME_STRINGS = [
    None,
    "",
    "2024-02-30 10:00:00",
    "2024-01-05T10:00:00",
    "2024-01-05",
    "2024-01-05 24:00:00",
    "2024-01-05 10:00:00.1234567",
]
EDGE_CASE_NUMBER_STRINGS = [
    None,
    "",
    "n/a",
    "1,5",
    " 12.5 ",
    "-300",
    "1e3",
    "99999999.9999995",
    "99999999.994",
    "1.0049996",
    "٣",
]


def write_messy_feeds(output_dir: Path, seed: int) -> str:
    gen = _MessyRowGenerator(seed)
    return write_feeds(
        output_dir,
        order_docs=gen.versions([gen.order() for _ in range(420)]),
        restaurant_docs=gen.versions([gen.restaurant() for _ in range(40)]),
        user_export=gen.repeated([gen.user() for _ in range(70)]),
        delivery_feed=gen.repeated([gen.delivery() for _ in range(500)]),
        courier_feed=gen.repeated([gen.courier() for _ in range(24)]),
        bonus_outbox=[
            gen.event(event_id)
            for event_id in [-2, -1, *range(0, 900, 2), 2**40, 2**62]
        ],
        bonus_users=[(user_id, gen.key("u", 30)) for user_id in range(-1, 90, 3)],
        bonus_ranks=[gen.rank(rank_id) for rank_id in range(-1, 14)],
        etl_settings=[gen.setting(setting_id) for setting_id in range(9)],
    )


class _MessyRowGenerator(random.Random):
    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.06):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def key(self, prefix: str, cardinality: int) -> str | None:
        return self.mostly(
            self.known_key(prefix, cardinality), [None, "unknown", f"{prefix.upper()}1"]
        )

    def known_key(self, prefix: str, cardinality: int) -> str:
        return self.mostly(
            f"{prefix}{self.randrange(cardinality)}", ["", "～", "\U0001f35c"]
        )

    def moment(self) -> datetime | None:
        return self.mostly(self.choice(TIMESTAMPS), EDGE_CASE_TIMESTAMPS, 0.1)

    def time_text(self, ts: datetime | None) -> str | None:
        return self.mostly(str(ts), EDGE_CASE_TIME_STRINGS)

    def name(self) -> str | None:
        return self.mostly(f"Name {self.randrange(3)}", EDGE_CASE_NAMES, 0.2)

    def some(self, factory, max_items: int) -> list | None:
        return self.mostly(
            [self.mostly(factory(), [None]) for _ in range(self.randint(1, max_items))],
            [None, []],
        )

    def repeated(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def versions(self, documents: list[dict]) -> list[dict]:
        """Add re-fetched and duplicate documents. Rows sharing an id, update time and fetch time are identical."""
        refetched = [
            document | {"fetched_at": self.choice(POLL_TIMES)}
            for document in documents[::7]
        ]
        unique = {
            (row["object_id"], row["update_ts"], row["fetched_at"]): row
            for row in documents + refetched
        }
        return self.repeated(list(unique.values()))

    def order(self) -> dict:
        def make_order_item() -> dict:
            price = self.mostly(
                Decimal("250.50"), [None, Decimal("-1.01"), Decimal("999999999999.99")]
            )
            return {
                "id": self.key("p", 5),
                "name": self.name(),
                "price": price,
                "quantity": self.mostly(2, [None, 0, -1]),
            }

        def make_status() -> dict:
            return {
                "status": self.choice(["OPEN", "COOKING", "CLOSED", None]),
                "ts": self.moment(),
            }

        return {
            "object_id": self.known_key("o", 260),
            "restaurant": self.mostly({"id": self.key("r", 7)}, [None]),
            "order_date": self.moment(),
            "order_user": self.mostly({"id": self.key("u", 30)}, [None]),
            "order_items": self.some(make_order_item, 8),
            "bonus_payment": self.choice([None, Decimal(0), Decimal("10.10")]),
            "statuses": self.some(make_status, 4),
            "final_status": self.mostly(
                "CLOSED",
                [None, "CANCELLED", "CANCELLED", "CANCELLED", "OPEN", "closed"],
                0.35,
            ),
            "update_ts": self.moment(),
            "fetched_at": self.choice(POLL_TIMES),
        }

    def restaurant(self) -> dict:
        def make_menu_item() -> dict:
            edge_case_prices = [
                None,
                *map(
                    Decimal,
                    (
                        "-0.004",
                        "-0.005",
                        "999000000.994",
                        "999000000.995",
                        "99999999999999.99999",
                    ),
                ),
            ]
            return {
                "id": self.key("p", 20),
                "name": self.name(),
                "price": self.mostly(Decimal("100.005"), edge_case_prices, 0.2),
            }

        return {
            "object_id": self.known_key("r", 7),
            "restaurant_name": self.name(),
            "menu": self.some(make_menu_item, 16),
            "update_ts": self.moment(),
            "fetched_at": self.choice(POLL_TIMES),
        }

    def user(self) -> tuple:
        update_ts = self.moment()
        document = {
            "_id": self.mostly({"$oid": self.key("u", 30)}, ["u1", {"$oid": 7}]),
            "name": self.name(),
            "login": self.mostly(self.key("login", 110), [42]),
            "update_ts": {
                "$date": self.mostly(
                    f"{update_ts.isoformat()}Z" if update_ts else None,
                    EDGE_CASE_TIME_STRINGS,
                )
            },
            self.choice(["settings", "Notes", "é"]): self.choice(
                [None, {"name": "nested"}, [1, "two"]]
            ),
        }
        return self.json_text(document), self.choice(POLL_TIMES)

    def courier(self) -> tuple:
        return self.key("c", 12), self.name(), self.choice(POLL_TIMES)

    def delivery(self) -> dict:
        order_ts = self.moment()
        return {
            "order_id": self.key("o", 280),
            "order_ts": self.time_text(order_ts),
            "delivery_id": self.key("trip", 4),
            "courier_id": self.key("c", 12),
            "address": self.name(),
            "delivery_ts": self.time_text(
                self.mostly(
                    order_ts and order_ts + self.choice(DELAYS), EDGE_CASE_TIMESTAMPS
                )
            ),
            "rate": self.mostly(
                self.choice("345"),
                [None, "4.5", "4.89", "4.9", " +4 ", "0", "-3", "2147483648"],
                0.2,
            ),
            "order_sum": self.mostly(
                self.choice(["2000", "2187.50", "501", "3333.335"]),
                EDGE_CASE_NUMBER_STRINGS,
                0.2,
            ),
            "tip_sum": self.mostly(
                self.choice(["0", "10.005", None]), EDGE_CASE_NUMBER_STRINGS, 0.1
            ),
            "fetched_at": self.choice(POLL_TIMES),
        }

    def event(self, event_id: int) -> tuple:
        def make_line_item() -> dict:
            return self.with_gaps(
                {
                    "product_id": self.key("p", 20),
                    "product_name": self.name(),
                    "price": self.mostly(
                        self.choice([250.5, 100, 1.0049996]),
                        [*EDGE_CASE_NUMBER_STRINGS, 10**12, True],
                        0.1,
                    ),
                    "quantity": self.mostly(
                        self.choice([1, 2, "2"]), [None, 0, -1, 2.0, 1.5, 2**31]
                    ),
                    "product_cost": self.mostly(9, EDGE_CASE_NUMBER_STRINGS),
                    "bonus_payment": self.mostly(
                        self.choice([0, 0, 20.5, 400]), EDGE_CASE_NUMBER_STRINGS, 0.03
                    ),
                    "bonus_grant": self.mostly(
                        self.choice([0, 55.55]), EDGE_CASE_NUMBER_STRINGS, 0.03
                    ),
                }
            )

        order_ts = self.moment()
        payload = {
            "user_id": self.key("u", 30),
            "order_id": self.key("o", 260),
            "order_date": self.time_text(order_ts),
            "product_payments": self.mostly(
                self.some(
                    lambda: self.mostly(make_line_item(), [5, "text", [1]], 0.02), 4
                ),
                [{}, "[]"],
            ),
        }
        event_ts = self.mostly(
            order_ts and order_ts + self.choice(DELAYS), [None, *TIMESTAMPS], 0.3
        )
        event_type = self.mostly(
            "bonus_transaction", [None, "BONUS_TRANSACTION", "card_linked"]
        )
        return (
            event_id,
            event_ts,
            event_type,
            self.mostly(self.json_text(payload), [None], 0.02),
        )

    def rank(self, rank_id: int) -> tuple:
        threshold = self.mostly(
            Decimal(
                self.choice(["0", "0.004", "0.004", "500", "500", "2000.5", "6000"])
            ),
            [None, Decimal(-50)],
            0.2,
        )
        return (
            rank_id,
            self.mostly(self.name(), ["x" * 2049]),
            self.mostly(Decimal(3), [None, Decimal(-1)], 0.2),
            threshold,
        )

    def setting(self, setting_id: int) -> tuple:
        job = self.choice(
            [None, "delivery", "ordersystem_orders", "ordersystem_users", "dm_orders"]
        )
        return (
            setting_id,
            self.mostly(str(self.moment()), EDGE_CASE_TIME_STRINGS, 0.3),
            job,
        )

    def with_gaps(self, fields: dict) -> dict:
        return {name: value for name, value in fields.items() if self.random() > 0.02}

    def json_text(self, fields: dict) -> str:
        text = json.dumps(self.with_gaps(fields), ensure_ascii=self.random() < 0.5)
        return self.mostly(
            text,
            [
                text[:-1],
                f"{text} x",
                f"{text}]",
                f"{text},{text}",
                f"[{text}]",
                f" {text}\n",
                "",
                "{}",
            ],
        )
