"""Test file and database readers. The malformed files and the JDBC URL are synthetic."""

import json
from decimal import Decimal
from types import SimpleNamespace

from tests.support import parse_ts, feed, make_df, values
from tiffin.operators.constraints import get_valid_rows
from tiffin.plans import intake, staging
from tiffin.sources.delivery_api import COURIER_FIELDS, read_responses
from tiffin.sources.outbox import parse_transactions
from tiffin.sources.relational import JdbcTable, read_incremental


def test_order_import_parses_extended_json_and_quarantines_malformed_lines(
    layers, tmp_path
):
    timestamp = {"$date": "2024-03-10T02:30:00.000001Z"}
    document = {
        "_id": {"$oid": "o1"},
        "user": {"id": {"$oid": "u1"}},
        "order_items": [{"id": {"$oid": "p1"}, "price": 1.5, "quantity": 2}, None],
        "statuses": [{"status": "OPEN", "ts": timestamp}],
        "update_ts": timestamp,
    }
    line = json.dumps(document)
    malformed = [line[:-1], f"{line} x", "null"]
    (tmp_path / "orders.jsonl").write_text(
        "\n".join([line, "", *malformed, line.replace("2024", "2021")])
    )

    table = intake.import_order_export(str(tmp_path / "orders.jsonl"), layers.staging)
    actual = values(
        table.read(),
        "object_id",
        "restaurant",
        "order_user.id",
        "order_items.id",
        "statuses.ts",
    )
    assert actual == [
        ("o1", None, "u1", ["p1", None], [parse_ts("2024-03-10 02:30:00.000001")])
    ]
    quarantined = [
        json.loads(record)["line"] for record in values(table.rejected(), "record")
    ]
    assert sorted(quarantined) == sorted(malformed)


def test_malformed_elements_and_files_do_not_affect_valid_records(layers, tmp_path):
    recent_order = {"order_ts": "2024-01-01 00:00:00"}
    elements = [
        {"order_id": "old", "order_ts": "2022-01-01 00:00:00"},
        7,
        None,
        recent_order | {"order_id": "a", "rate": 5, "sum": "1.5"},
        recent_order | {"order_id": "b", "rate": 4.0, "sum": "?"},
    ]
    responses_dir = tmp_path / "responses"
    responses_dir.mkdir()
    for name, text in {
        "good": json.dumps(elements, indent=2),
        "none": "[]",
        "object": json.dumps(recent_order),
        "cut": "[{",
    }.items():
        (responses_dir / name).write_text(text)

    table = intake.import_delivery_responses(str(responses_dir), layers.staging)
    assert values(table.read(), "order_id", "rate", "order_sum") == [
        ("a", 5, Decimal("1.5")),
        ("b", None, None),
    ]
    quarantined = [
        json.loads(record)["file"] for record in values(table.rejected(), "record")
    ]
    assert [path.rsplit("/")[-1] for path in quarantined] == ["cut", "object"]


def test_api_responses_load_into_staging(spark, layers, tmp_path):
    (tmp_path / "couriers.json").write_text('[\n{"_id": "c1", "name": "O\'Hara"}\n]')
    couriers_df = get_valid_rows(
        read_responses(spark, str(tmp_path / "couriers.json"), COURIER_FIELDS)
    )
    run = staging.stage(staging.COURIERS, couriers_df, layers.staging)
    assert values(run.added(), "courier_name") == ["O'Hara"]


def test_unquoted_json_amounts_are_rounded_from_full_precision(spark):
    payloads = [
        '{"product_payments":[{"price":1.0049996}]}',
        '{"product_payments":[{"price":1.004999499999999999}]}',
        "{}",
        '{"product_payments":[]}',
    ]
    events_df = feed(
        spark,
        "bonus_outbox",
        [
            (event_id, None, "bonus_transaction", payload)
            for event_id, payload in enumerate(payloads)
        ],
    )
    assert values(parse_transactions(events_df), "event_id", "price", "body") == [
        (0, Decimal("1.01"), None),
        (1, Decimal("1.00"), None),
        (2, None, "{}"),
    ]


def test_incremental_jdbc_read_partitions_only_new_id_range(spark):
    calls = []

    def fake_jdbc(url, table, properties, **partition_options):
        """Simulate a database where row 50 is inserted between the first two queries."""
        calls.append(partition_options)
        ids = [(1,), (20,), (40,)] + [(50,)] * (len(calls) > 1)
        make_df(spark, "id int", ids).createOrReplaceTempView("outbox")
        return spark.sql(f"SELECT * FROM {table}")

    source = JdbcTable(
        "jdbc:example://nowhere.invalid/loyalty", "outbox", connections=4
    )
    session = SimpleNamespace(read=SimpleNamespace(jdbc=fake_jdbc))
    assert values(read_incremental(session, source, "id", cursor=1)) == [20, 40]
    assert calls[1] == {
        "column": "id",
        "lowerBound": 20,
        "upperBound": 40,
        "numPartitions": 4,
    }
    assert values(read_incremental(session, source, "id", cursor=50)) == []
