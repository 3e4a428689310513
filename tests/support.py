"""Helpers for building test inputs and comparing results. All people, restaurants and ids are fictional."""

import json
import math
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiffin.definitions import build_definition_sql
from tiffin.sources.feeds import FEED_SCHEMAS

parse_ts = datetime.fromisoformat


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    columns = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(columns.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema=columns)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def feed(spark: SparkSession, name: str, rows: Iterable[dict | tuple]) -> DataFrame:
    return make_df(spark, FEED_SCHEMAS[name], rows)


def write_feeds(output_dir: Path, **rows: Iterable[dict | tuple]) -> str:
    """Write every feed to a landing directory as Parquet. Unspecified feeds are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in FEED_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect rows as tuples (scalars for a single column), sorted with nulls first."""
    collected = [tuple(row) for row in rows.select(*columns or ["*"]).collect()]
    collected.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in collected]


def run_sql(source_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(source_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def run_sql_definition(source_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition against the feeds in ``source_dir``."""
    return run_sql(source_dir, build_definition_sql(name))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert multiset equality on the expected columns, using a relative tolerance for floats."""

    def sort_rows(table: pa.Table) -> list[tuple]:
        rows = zip(*[table[name].to_pylist() for name in expected.column_names])
        return sorted(
            rows,
            key=lambda row: [
                (v is not None, v) for v, exact in zip(row, is_exact) if exact
            ],
        )

    def values_match(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return math.isclose(left, right, rel_tol=1e-9) if both_floats else left == right

    is_exact = [not pa.types.is_floating(column.type) for column in expected.schema]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row} in {expected.column_names}"


def get_executed_plan(rows: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run the job and return the number of shuffle bytes written."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - before


# Factories for valid feed rows. Tests override only the fields they exercise.


def order(key: str, placed: str = "2024-01-15 12:00:00", **overrides) -> dict:
    return {
        "object_id": key,
        "restaurant": {"id": "r1"},
        "order_date": parse_ts(placed),
        "order_user": {"id": "u1"},
        "final_status": "CLOSED",
        "update_ts": parse_ts(placed),
        "fetched_at": parse_ts(placed),
    } | overrides


def restaurant(
    key: str = "r1",
    updated: str = "2023-01-01",
    name: str | None = "Corner Pot",
    **prices: int,
) -> dict:
    menu = [
        {"id": item, "name": f"Dish {item}", "price": Decimal(price)}
        for item, price in prices.items()
    ]
    return {
        "object_id": key,
        "restaurant_name": name,
        "menu": menu,
        "update_ts": parse_ts(updated),
        "fetched_at": parse_ts(updated),
    }


def user(
    key: str = "u1", login: str | None = "ann", updated: str = "2023-01-01", **fields
) -> dict:
    update_ts = {"$date": f"{parse_ts(updated).isoformat()}Z"}
    document = {
        "_id": {"$oid": key},
        "name": "Ann",
        "login": login,
        "update_ts": update_ts,
    } | fields
    return {"doc": json.dumps(document), "fetched_at": parse_ts(updated)}


def courier(
    key: str = "c1", name: str | None = "Kim", fetched: str = "2023-01-01"
) -> dict:
    return {"courier_id": key, "courier_name": name, "fetched_at": parse_ts(fetched)}


def delivery(key: str, delivered: str = "2024-01-15 12:40:00", **overrides) -> dict:
    return {
        "order_id": key,
        "order_ts": delivered,
        "delivery_id": f"trip-{key}",
        "courier_id": "c1",
        "address": "1 Test Lane",
        "delivery_ts": delivered,
        "rate": "5",
        "order_sum": "1000",
        "tip_sum": "0",
        "fetched_at": parse_ts(delivered),
    } | overrides


def make_payment(product_id: str = "p1", **overrides) -> dict:
    return {
        "product_id": product_id,
        "price": 100,
        "quantity": 1,
        "bonus_payment": 0,
        "bonus_grant": 0,
    } | overrides


def make_transaction(
    event_id: int,
    key: str,
    payments: Sequence[dict],
    placed: str = "2024-01-15 12:00:00",
) -> tuple:
    payload = {
        "user_id": "u1",
        "order_id": key,
        "order_date": placed,
        "product_payments": list(payments),
    }
    return event_id, parse_ts(placed), "bonus_transaction", json.dumps(payload)
