"""End-to-end tests from landed exports and API responses to payouts. Malformed files are synthetic."""

import json

import pytest

from tests.support import (
    parse_ts,
    make_df,
    make_payment,
    make_transaction,
    user,
    values,
    write_feeds,
)
from tiffin import cli
from tiffin.plans import tables
from tiffin.plans.tables import open_layers
from tiffin.sources.document_export import envelopes_of_unknown_shape
from tiffin.sources.landed import read_lines


def make_export_document(key: str, updated: str, **fields) -> str:
    return json.dumps(
        {"_id": {"$oid": key}, "update_ts": {"$date": f"{updated}T00:00:00Z"}, **fields}
    )


@pytest.fixture
def landed(tmp_path):
    order_fields = {
        "restaurant": {"id": {"$oid": "r1"}},
        "user": {"id": {"$oid": "u1"}},
        "final_status": "CLOSED",
    }
    order = make_export_document(
        "o1",
        "2024-01-16",
        date={"$date": "2024-01-15T12:00:00Z"},
        cutlery=[2, None],
        **order_fields,
    )
    menu = [{"_id": {"$oid": "p1"}, "name": "Soup", "price": 100}]
    timestamps = {
        "order_ts": "2024-01-15 12:00:00",
        "delivery_ts": "2024-01-15 12:40:00",
    }
    delivery = {
        "order_id": "o1",
        "delivery_id": "d1",
        "courier_id": "c1",
        "address": "1 Test Lane",
    }
    files = {
        "orders/a.json": f"{order}\n{order[:-1]}",
        "restaurants/a.json": make_export_document(
            "r1", "2023-01-01", name="Corner Pot", menu=menu
        ),
        "users/a.json": user()["doc"],
        "couriers/a.json": '[{"_id": "c1", "name": "Kim"}]',
        "couriers/empty page.json": "",
        "deliveries/a b.json": json.dumps(
            [{**delivery, **timestamps, "rate": 5, "sum": 1000, "tip_sum": 100}]
        ),
        "deliveries/b.json": "Bad gateway",
    }
    for name, text in files.items():
        path = tmp_path / name.replace("/", "/fetched_at=20240117T010000.5/")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    write_feeds(
        tmp_path / "loyalty", bonus_outbox=[make_transaction(1, "o1", [make_payment()])]
    )
    return tmp_path


def test_settle_computes_payouts_from_landed_files_and_is_idempotent(
    spark, landed, root
):
    def settle(output_dir: str) -> list:
        sources = (
            "orders",
            "restaurants",
            "users",
            "couriers",
            "deliveries",
            "loyalty",
        )
        source_args = [f"--{name}={landed / name}" for name in sources]
        cli.main(
            [
                "settle",
                *source_args,
                f"--root={root}",
                "--as-of=2024-02-10 08:30",
                f"--output={landed / output_dir}",
            ]
        )
        assert values(
            spark.read.parquet(str(landed / output_dir)), "payee_name", "payout"
        ) == [
            ("Corner Pot", 75),
            ("Kim", 285),
        ]
        return [
            table.progress
            for layer in open_layers(spark, root)[:2]
            for table in layer.tables()
        ]

    assert settle("first") == settle("second")
    get_table = open_layers(spark, root).staging.table
    payload = json.loads(get_table(tables.STG_ORDERS).read().first().object_value)
    assert payload["cutlery"] == [2, None] and "fetched_at" not in payload
    assert "cutlery" in get_table(tables.STG_ORDERS).rejected().first().record
    for spec, text in (
        (tables.STG_COURIERS, ""),
        (tables.STG_DELIVERIES, "Bad gateway"),
    ):
        [rejected_row] = get_table(spec).rejected().collect()
        assert (rejected_row.reason, json.loads(rejected_row.record)["text"]) == (
            "not_a_json_array",
            text,
        )


def test_fetched_at_is_parsed_from_partition_directory(spark, landed):
    assert values(read_lines(spark, str(landed / "users")), "fetched_at") == [
        parse_ts("2024-01-17 01:00:00.5")
    ]


def test_preserves_numeric_literals_and_rejects_malformed_ones(spark):
    numbers = f'[1e400,2.0,-0,{"1234567890" * 5},1.50E-3,"7 \\" 8\\\\",{{"9":true}},"{"long " * 50_000}"]'
    prefix = make_export_document("u1", "2023-01-01")[:-1]
    lines = [
        f'{prefix}, "n": {value}}}' for value in (numbers, "01", "1.", "-", "{1: 2}")
    ]
    lines.append('{"_id": {"$oid": 5}}')
    envelopes_df = envelopes_of_unknown_shape(
        make_df(spark, "doc string", [(line,) for line in lines])
    )
    assert values(envelopes_df.filter("object_id IS NOT NULL"), "object_value") == [
        f'{{"n":{numbers}}}'
    ]
