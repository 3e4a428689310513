"""Test that tables stay consistent and retain all files across failures, reruns and compaction."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.support import (
    assert_same_rows,
    parse_ts,
    run_sql_definition,
    make_df,
    values,
)
from tiffin.functions.calendar import timestamp_ntz_literal
from tiffin.operators.joins import prefilter_by_keys
from tiffin.plans.replays import (
    SimulatedLoadFailure,
    FailingProgressLog,
    late_parent_retry,
)
from tiffin.storage import Increment, Layer, Table, TableSpec

NAMES_SPEC = TableSpec("names", "id bigint, name string", key=("id",))
COPIES_SPEC = TableSpec("copies", "id bigint, name string", key=("id",))
DAYS = TableSpec("days", "day date, amount int", period="day")


@pytest.fixture
def reopen(spark, root):
    """Provide a function that opens a table with no in-memory state, as a new process would."""
    return lambda spec=NAMES_SPEC: Layer(spark, root).table(spec)


@pytest.fixture
def names(spark):
    return lambda *rows: make_df(spark, NAMES_SPEC.columns, rows)


def test_missing_table_reads_as_empty(reopen):
    assert reopen().published().dtypes == [("id", "bigint"), ("name", "string")]
    assert (
        values(reopen().read())
        == values(reopen().pending())
        == values(reopen().rejected())
        == []
    )


def test_rejects_accumulate_and_pending_rows_are_replaced(spark, reopen):
    schema = "id bigint, name string, reason string, record string, waiting_for string"
    reopen().append(
        make_df(
            spark,
            schema,
            [
                (1, "a", None, None, None),
                (8, "b", "bad", "{}", "x"),
                (9, "c", None, None, "x"),
            ],
        )
    )
    assert (values(reopen().pending(), "name"), reopen().progress.last_id) == (["c"], 1)
    reopen().append(
        make_df(
            spark,
            schema,
            [(2, "c", None, None, None), (None, None, "worse", "{}", None)],
        )
    )
    assert values(reopen().published()) == [(1, "a"), (2, "c")]
    assert (values(reopen().rejected(), "reason"), values(reopen().pending())) == (
        ["bad", "worse"],
        [],
    )


def test_cursor_preserves_microseconds_in_dst_gap(spark, root, reopen, names):
    ts = parse_ts("2024-03-10 02:30:00.000001")
    reopen().append(
        names((1, "a")),
        {"ts": timestamp_ntz_literal(ts), "id": F.max("id"), "batch": 2**40},
    )
    assert reopen().progress.cursors == {"ts": ts, "id": 1, "batch": 2**40}
    assert values(Layer(spark, root).progress.current(), "job", "time_cursors.ts") == [
        ("names", ts)
    ]


def test_empty_batch_leaves_progress_unchanged(reopen, names):
    reopen().append(names((1, "a")))
    before = reopen().progress
    reopen().append(names())
    reopen().upsert(names())
    assert reopen().progress == before


def test_failed_write_leaves_table_unchanged(reopen, names):
    reopen().upsert(names((1, "a")))
    with pytest.raises(SparkRuntimeException):
        reopen().upsert(
            names((1, "b"), (2, "c")).withColumn(
                "name", expr("if(id = 2, raise_error('lost'), name)")
            )
        )
    assert values(reopen().published()) == [(1, "a")]
    reopen().upsert(names((1, "b")))
    assert values(reopen().published()) == [(1, "b")]


def test_retry_after_failed_commit_does_not_duplicate_rows(spark, root, reopen, names):
    failing_layer = Layer(spark, root)
    failing_layer.progress = FailingProgressLog(spark, failing_layer.folder)
    with pytest.raises(SimulatedLoadFailure):
        failing_layer.table(NAMES_SPEC).append(names((1, "a")))
    assert list(Path(root, "names").glob("*/*/*.parquet")) and reopen().is_empty
    reopen().append(names((1, "a")))
    assert values(reopen().published()) == [(1, "a")]
    assert reopen().unused_folders() == [
        f"file:{root}/names/batch=000000001/outcome=loaded"
    ]


def test_detects_concurrent_writer(reopen, names):
    stale_table = reopen()
    reopen().append(names((1, "a")))
    with pytest.raises(RuntimeError, match="another writer"):
        stale_table.append(names((1, "b")))
    assert values(reopen().published()) == [(1, "a")]


def test_replace_overwrites_only_given_periods_even_with_empty_input(spark, reopen):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    reopen(DAYS).replace(make_df(spark, DAYS.columns, [(january, 1), (february, 2)]))
    reopen(DAYS).replace(
        make_df(spark, DAYS.columns, [(february, 3)]), periods=[february]
    )
    assert values(reopen(DAYS).published()) == [(january, 1), (february, 3)]
    reopen(DAYS).replace(make_df(spark, DAYS.columns, []), periods=[january])
    assert values(reopen(DAYS).published()) == [(february, 3)]


def test_compaction_preserves_rows_and_reader_cursors(spark, root, reopen, names):
    reopen().upsert(names((1, "a"), (2, "b")))
    first_read = Increment(reopen(COPIES_SPEC), reopen())
    reopen(COPIES_SPEC).append(first_read.new_rows(NAMES_SPEC), first_read.cursors)
    assert not Increment(reopen(COPIES_SPEC), reopen()).has_news()
    reopen().upsert(names((2, None), (3, "c")))
    files_before = set(Path(root).rglob("*.parquet"))

    for table in Layer(spark, root).tables():
        table.compact()
    assert values(reopen().published()) == [(1, "a"), (2, None), (3, "c")]
    assert values(
        Increment(reopen(COPIES_SPEC), reopen()).new_rows(NAMES_SPEC), "id"
    ) == [2, 3]
    assert (reopen().batch_count, len(reopen().unused_folders())) == (1, 2)
    assert files_before < set(Path(root).rglob("*.parquet"))


def test_loads_write_each_row_once_and_defer_merging_to_compaction(
    spark, root, reopen, names
):
    table = reopen()
    rows = [(key, f"n{key}") for key in range(1, 19)]
    for key, name in rows:
        (table.append if key % 2 else table.upsert)(names((key, name)))
    assert spark.read.parquet(f"{root}/names").count() == reopen().batch_count == 18
    assert reopen().unused_folders() == []

    table.compact()
    assert reopen().batch_count == 1 and set(values(reopen().published())) == set(rows)


def test_lagging_reader_gets_each_change_once_after_compaction(reopen, names):
    table = reopen()
    table.upsert(names((1, "a"), (2, "b")))
    table.upsert(names((1, "read"), (3, "c")))
    last_read_batch = table.progress.batch
    table.upsert(names((2, "stale"), (4, "d")))
    table.upsert(names((2, "new"), (3, None)))
    table.compact()

    assert reopen().batch_count == 1
    assert values(reopen().published()) == [
        (1, "read"),
        (2, "new"),
        (3, None),
        (4, "d"),
    ]
    assert values(reopen().read(last_read_batch), "id", "name") == [
        (2, "new"),
        (3, None),
        (4, "d"),
    ]
    table.upsert(names((4, "later")))
    assert values(reopen().read(last_read_batch), "id", "name") == [
        (2, "new"),
        (3, None),
        (4, "later"),
    ]


def test_compaction_preserves_rejects_and_pending_row_releases(spark, reopen, names):
    def append_batch(released_ids: list[int], *rows: tuple) -> None:
        batch_df = make_df(
            spark, "id bigint, name string, reason string, waiting_for string", rows
        )
        table.append(batch_df, released=names(*[(key, None) for key in released_ids]))

    table = reopen()
    append_batch(
        [],
        (1, "a", None, "x"),
        (2, "b", None, "x"),
        (3, "c", None, "z"),
        (8, "h", "bad", None),
    )
    append_batch([1, 2], (1, "a", None, None), (2, "b", None, "y"), (4, "d", None, "w"))
    append_batch([4], (4, "d", None, None), (9, "i", "worse", None))
    table.compact()

    assert reopen().batch_count == 1
    assert values(reopen().published()) == [(1, "a"), (4, "d")]
    assert values(reopen().pending(), "id", "waiting_for") == [(2, "y"), (3, "z")]
    assert values(reopen().rejected(), "reason") == ["bad", "worse"]


def test_compaction_between_runs_does_not_change_results(
    monkeypatch, spark, small_feeds
):
    def with_compaction(write):
        def write_and_compact(table, *args, **kwargs) -> None:
            write(table, *args, **kwargs)
            if table.batch_count > 1:
                table.compact()

        return write_and_compact

    monkeypatch.setattr(Table, "append", with_compaction(Table.append))
    monkeypatch.setattr(Table, "upsert", with_compaction(Table.upsert))
    result = late_parent_retry(spark, small_feeds)
    assert_same_rows(
        result.toArrow(), run_sql_definition(small_feeds, "late_parent_retry")
    )


def test_key_prefilter_applies_only_to_large_table_and_small_batch(
    monkeypatch, reopen, names
):
    reopen().upsert(names((1, "a"), (2, "b"), (3, "c")))
    reopen().upsert(names((2, "new")))
    keys_df = names((2, None), (2, None), (9, None)).select("id")
    assert values(reopen().read_for(keys_df), "name") == ["a", "c", "new"]
    monkeypatch.setattr("tiffin.storage.table.LARGE_TABLE", 4)
    assert values(reopen().read_for(keys_df), "name") == ["new"]
    assert values(
        prefilter_by_keys(reopen().read(), keys_df, small_batch=2), "name"
    ) == ["a", "c", "new"]


def test_table_path_supports_spaces(spark, tmp_path, names):
    location = str(tmp_path / "my warehouse")
    Layer(spark, location).table(NAMES_SPEC).append(names((1, "a")))
    assert values(Layer(spark, location).table(NAMES_SPEC).published()) == [(1, "a")]
