"""Replay feed history as successive runs to exercise the incremental loads.

Every run reopens the warehouse, so it sees only the state that earlier runs persisted.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, percentile_approx

from tiffin.functions.calendar import INITIAL_CURSOR, run_number, timestamp_ntz_literal
from tiffin.functions.money import round_to_cents
from tiffin.operators.merge import union_by_name, count_rows
from tiffin.plans import staging, tables
from tiffin.plans.marts import load_restaurant_settlement, settle_month
from tiffin.plans.options import CursorMode, LoadOptions, OnConflict
from tiffin.plans.runs import (
    DEFAULT_RUN_TIME,
    DELIVERY_FEEDS,
    ORDER_FEEDS,
    SALES_FEEDS,
    build,
)
from tiffin.plans.staging import StagingLoad
from tiffin.plans.tables import Layers, open_layers
from tiffin.plans.warehouse import SalesLoad, load_warehouse
from tiffin.session import new_workspace, run_concurrently
from tiffin.sources.feeds import Feeds
from tiffin.storage import Table, TableSpec
from tiffin.storage.progress import Progress, ProgressLog

# Cutoff timestamps that split the history into runs. The final run loads all remaining rows.
DEFAULT_CUTOFFS = (datetime(2023, 10, 1), datetime(2024, 1, 1))
DEFAULT_SETTLEMENT_TIMES = tuple(
    datetime(2024, month, 10, 8, 30) for month in (1, 2, 3)
)


def nightly_warehouse_runs(
    spark: SparkSession, source_dir: str, cuts: Sequence[datetime] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Replay warehouse loads and count the added, stored and pending orders, sales and deliveries per run."""
    targets = (tables.ORDERS, tables.SALES, tables.DELIVERIES)
    return union_by_name(
        count_rows(
            rows_added=added, rows_stored=table.read(), rows_pending=table.pending()
        ).select(lit(run_no).alias("run_no"), lit(table.spec.name).alias("job"), "*")
        for run_no, table, added in _replay(
            spark, source_dir, (*SALES_FEEDS, *DELIVERY_FEEDS), targets, cuts
        )
    )


def late_parent_retry(
    spark: SparkSession, source_dir: str, cuts: Sequence[datetime] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Return the run that staged each delivery and the run, if any, that loaded it once its courier existed."""
    runs = list(_replay(spark, source_dir, DELIVERY_FEEDS, [tables.DELIVERIES], cuts))
    loaded = [added.withColumn("loaded_run", lit(run_no)) for run_no, _, added in runs]
    _, final_table, _ = runs[-1]
    return union_by_name([*loaded, final_table.pending()]).select(
        "order_id",
        "courier_key",
        run_number(col("fetched_at"), cuts).alias("staged_run"),
        "loaded_run",
    )


def incremental_delivery_runs(
    spark: SparkSession, source_dir: str, cuts: Sequence[datetime] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Stage deliveries incrementally with an exclusive order-time cursor, which skips late-arriving rows.

    Return each stored order with the run that staged it and that run's starting cursor.
    """
    load = staging.DELIVERIES
    root = new_workspace(spark)
    feeds = Feeds(spark, source_dir)
    batches = []
    for run_no, cutoff in enumerate([*cuts, None], start=1):
        snapshot = _feeds_as_of(feeds, [load], cutoff)[load.feed]
        run = staging.stage(load, snapshot, open_layers(spark, root).staging)
        cursor = run.cursors.get(load.time_column, INITIAL_CURSOR)
        batches.append(
            run.added().withColumns(
                {"run_no": lit(run_no), "cursor_before": timestamp_ntz_literal(cursor)}
            )
        )
    return union_by_name(batches).select(
        "order_id",
        "order_ts",
        "courier_id",
        "delivery_ts",
        "rate",
        "order_sum",
        "tip_sum",
        "run_no",
        "cursor_before",
    )


def monthly_settlement_runs(
    spark: SparkSession,
    source_dir: str,
    run_times: Sequence[datetime] = DEFAULT_SETTLEMENT_TIMES,
) -> DataFrame:
    """Settle restaurants at each of ``run_times`` in order, each run starting where the previous one ended."""
    root = new_workspace(spark)
    build([tables.SALES], spark, source_dir, root)
    for as_of in run_times:
        layers = open_layers(spark, root)
        load_restaurant_settlement(layers.warehouse, layers.marts, as_of)
    report = open_layers(spark, root).marts.table(tables.RESTAURANT_SETTLEMENT)
    return report.published().drop("restaurant_id")


def run_month_end_in_update_mode(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
    on_conflict: OnConflict = OnConflict.UPDATE,
    cuts: Sequence[datetime] = DEFAULT_CUTOFFS[-1:],
) -> DataFrame:
    """Upsert documents over several runs, overwriting earlier versions, and return the payouts.

    The payouts then reflect cancellations, renames and new menu items. The other feeds and the facts load last.
    """
    layers = open_layers(spark, root)
    feeds = Feeds(spark, source_dir)
    options = LoadOptions(on_conflict=on_conflict)

    def stage_batch(load: StagingLoad, run_no: int) -> None:
        batch = feeds[load.feed].filter(
            run_number(col(load.arrival_column), cuts) == run_no
        )
        staging.StagingRun(load, layers.staging.table(load.table), options).take_all(
            batch
        )

    for run_no in range(1, len(cuts) + 2):
        run_concurrently(
            spark,
            {load.feed: partial(stage_batch, load, run_no) for load in ORDER_FEEDS},
        )
        load_warehouse(layers.staging, layers.warehouse, SalesLoad.parents, options)
    staging.stage_all(
        feeds,
        layers.staging,
        [load for load in staging.LOADS if load not in ORDER_FEEDS],
    )
    load_warehouse(layers.staging, layers.warehouse, options=options)
    return settle_month(layers.warehouse, layers.marts, as_of)


def restart_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simulate a failure during the sales load and return per-order totals after recovery.

    The outbox is loaded in three batches. The second fails after writing its rows but before saving its
    progress, which must not lose or duplicate any lines.
    """
    root = new_workspace(spark)
    build(SalesLoad.parents, spark, source_dir, root)
    outbox = Feeds(spark, source_dir)[staging.EVENTS.feed]
    first_cutoff, second_cutoff = outbox.agg(
        percentile_approx("id", [1 / 3, 2 / 3], 100)
    ).first()[0] or (0, 0)

    _load_sales(open_layers(spark, root), outbox.filter(col("id") <= first_cutoff))
    failing_layers = open_layers(spark, root)
    failing_layers.warehouse.progress = FailingProgressLog(
        spark, failing_layers.warehouse.folder
    )
    with suppress(SimulatedLoadFailure):
        _load_sales(failing_layers, outbox.filter(col("id") <= second_cutoff))

    restarted_layers = open_layers(spark, root)
    SalesLoad(restarted_layers.staging, restarted_layers.warehouse).run()
    _load_sales(restarted_layers, outbox)
    amounts = [
        round_to_cents(F.sum(name)).alias(name)
        for name in ("total_sum", "bonus_payment", "bonus_grant")
    ]
    lines = restarted_layers.warehouse.table(tables.SALES).read()
    return lines.groupBy("order_key").agg(
        count("*").alias("line_count"),
        count_distinct("event_id").alias("event_count"),
        *amounts
    )


class SimulatedLoadFailure(Exception):
    """Raised deliberately to test recovery from a failed load."""


class FailingProgressLog(ProgressLog):
    """Progress log that fails a load after its rows are written but before its progress is saved."""

    def save(self, job: str, progress: Progress) -> None:
        raise SimulatedLoadFailure(job)


def _load_sales(layers: Layers, outbox: DataFrame) -> None:
    staging.stage(staging.EVENTS, outbox, layers.staging)
    SalesLoad(layers.staging, layers.warehouse).run()


def _replay(
    spark: SparkSession,
    source_dir: str,
    loads: Sequence[StagingLoad],
    targets: Sequence[TableSpec],
    cuts: Sequence[datetime],
) -> Iterator[tuple[int, Table, DataFrame]]:
    """For each run and target, yield the run number, the table after that run, and the rows added."""
    root = new_workspace(spark)
    feeds = Feeds(spark, source_dir)
    options = LoadOptions(follow=CursorMode.ARRIVAL)
    for run_no, cutoff in enumerate([*cuts, None], start=1):
        layers = open_layers(spark, root)
        previous_batches = [
            layers.warehouse.table(spec).progress.batch for spec in targets
        ]
        staging.stage_all(
            _feeds_as_of(feeds, loads, cutoff), layers.staging, loads, options
        )
        load_warehouse(layers.staging, layers.warehouse, targets)
        for spec, previous_batch in zip(targets, previous_batches):
            table = layers.warehouse.table(spec)
            yield run_no, table, table.read(after_batch=previous_batch)


def _feeds_as_of(
    feeds: Mapping[str, DataFrame], loads: Sequence[StagingLoad], cut: datetime | None
) -> Mapping[str, DataFrame]:
    """Filter the feeds to rows that arrived before ``cut``, if given."""
    if cut is None:
        return feeds
    return {
        load.feed: feeds[load.feed].filter(
            col(load.arrival_column) < timestamp_ntz_literal(cut)
        )
        for load in loads
    }
