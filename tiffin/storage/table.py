"""Tables stored as immutable batches of plain Parquet.

Parquet has no transactions, so a load writes to a new folder and then commits a progress record listing
the active folders. A load that fails before the commit leaves an orphaned folder that readers ignore, and
its retry starts from the same state. Files are never overwritten or deleted::

    <layer>/<table>/batch=<n>/outcome=loaded/     successfully loaded rows
    <layer>/<table>/batch=<n>/outcome=rejected/   quarantined rows, with the reason and the offending record
    <layer>/<table>/batch=<n>/outcome=pending/    rows with a missing parent, retried when it arrives
    <layer>/<table>/batch=<n>/outcome=released/   keys of previously pending rows reprocessed by this batch
    <layer>/progress/<table>/<n>/                 cursors and the list of active folders

Each table supports only one writer at a time.
"""

import logging
from collections.abc import Collection, Mapping
from copy import copy
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from tiffin.operators.cursors import Cursor
from tiffin.operators.joins import lookup_join, prefilter_by_keys
from tiffin.operators.merge import union_by_name
from tiffin.session import configure, new_workspace
from tiffin.storage.buckets import BUCKETS_SETTING, read_bucketed, write_bucketed
from tiffin.storage.folder import StorageFolder
from tiffin.storage.progress import Progress, ProgressLog
from tiffin.storage.spec import TableSpec, column_types

log = logging.getLogger(__name__)

# Each cursor to commit is either a literal value or an aggregate over the rows being written.
Cursors = Mapping[str, Cursor | Column]

# Row count at which shuffling a table costs more than checking whether a batch is small.
LARGE_TABLE = 10_000_000

# Up to this row count, broadcasting a parent's keys and ids is cheaper than shuffling its child tables.
SMALL_PARENT = 1_000_000

LOADED, REJECTED, PENDING, RELEASED = OUTCOMES = (
    "loaded",
    "rejected",
    "pending",
    "released",
)

_OUTCOME_SCHEMA = "reason string, record string, waiting_for string"
_OUTCOME_EXPR = f"""
    CASE WHEN reason IS NOT NULL THEN '{REJECTED}'
         WHEN waiting_for = '' THEN '{RELEASED}'
         WHEN waiting_for IS NOT NULL THEN '{PENDING}'
         ELSE '{LOADED}' END
"""


class _BatchWriteStats(NamedTuple):
    """A batch's row counts by outcome, min and max id (0 if the table has no id column), and cursors."""

    counts: dict[str, int]
    id_range: tuple[int, ...]
    cursors: dict[str, Cursor]


class Layer:
    """A folder of tables and their progress log. Defaults to a new workspace in the shared folder."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = configure(spark)
        self.folder = StorageFolder(spark, location or new_workspace(spark))
        self.progress = ProgressLog(spark, self.folder)
        self._opened: dict[TableSpec, Table] | None = None

    def table(self, spec: TableSpec) -> "Table":
        """Open the current snapshot of a table. A missing table reads as empty."""
        table = Table(self, spec)
        return table if self._opened is None else self._opened.setdefault(spec, table)

    def frozen(self) -> "Layer":
        """Return a view for repeatable reads that pins each table's snapshot when it is first opened."""
        view = copy(self)
        view._opened = {}
        return view

    def tables(self) -> list["Table"]:
        """Open every table that has a committed batch."""
        layouts = [self.progress.latest(job).layout for job in self.progress.jobs()]
        return [
            self.table(TableSpec.from_layout(layout)) for layout in layouts if layout
        ]

    def create(self, spec: TableSpec) -> None:
        """Create the table and progress log folders if they do not exist."""
        self.progress.create()
        self.folder.create(spec.name)


class Table:
    """A snapshot of a table taken when it was opened, plus any writes made through this instance.

    Write methods accept the table's columns and, optionally, ``reason`` and ``record`` to quarantine a row
    or ``waiting_for`` to mark it as pending. A single Spark job writes loaded, rejected and pending rows.
    """

    def __init__(self, layer: Layer, spec: TableSpec):
        self.layer = layer
        self.progress = layer.progress.latest(spec.name)
        if self.progress.layout:
            num_buckets = TableSpec.from_layout(self.progress.layout).buckets
        else:
            num_buckets = (
                int(layer.spark.conf.get(BUCKETS_SETTING, "0"))
                if spec.key and not spec.period
                else 0
            )
        self.spec = replace(spec, buckets=num_buckets)

    @property
    def is_empty(self) -> bool:
        """Whether the table has no loaded rows."""
        return not self._folders(LOADED)

    @property
    def has_pending(self) -> bool:
        """Whether the table may have pending rows with a missing parent."""
        return bool(self._folders(PENDING))

    @property
    def batch_count(self) -> int:
        """The number of distinct batches among the active folders."""
        return len({_parse_batch_number(folder) for folder in self.progress.folders})

    def read(self, after_batch: int = 0, period: date | None = None) -> DataFrame:
        """Read current rows, optionally limited to batches after ``after_batch`` or to one ``period``."""
        return self._current(
            self._scan(LOADED, self.spec.stored_columns, after_batch, period),
            after_batch,
        )

    def read_for(self, keys_df: DataFrame) -> DataFrame:
        """Read current rows for a join with ``keys_df``, whose columns must be part of the table key.

        Unmatched rows may be filtered out to avoid shuffling a large table for a small batch.
        """
        df = self._scan(LOADED, self.spec.stored_columns)
        if self.progress.rows_written >= LARGE_TABLE:
            df = prefilter_by_keys(df, keys_df)
        return self._current(df)

    def read_as_parent(self) -> DataFrame:
        """Read current rows for an id lookup, with a broadcast hint if the table is known to be small."""
        return (
            broadcast(self.read())
            if self.progress.rows_written <= SMALL_PARENT
            else self.read()
        )

    def published(self) -> DataFrame:
        """Return current rows without metadata columns."""
        return self.read().select(*column_types(self.spec.columns))

    def pending(self) -> DataFrame:
        """Return unreleased pending rows, with the missing dependency in ``waiting_for``."""
        pending_df = self._scan(
            PENDING, f"{self.spec.stored_columns}, waiting_for string"
        )
        return self._unless_later(
            pending_df, self._scan(RELEASED, self.spec.stored_columns)
        )

    def rejected(self, period: date | None = None) -> DataFrame:
        """Return the ``reason``, ``record`` and ``load_batch`` of each quarantined row."""
        return self._scan(
            REJECTED, "reason string, record string, load_batch int", period=period
        )

    def not_quarantined(self, rejected_df: DataFrame) -> DataFrame:
        """Exclude already quarantined records from ``rejected_df``, for loads that reprocess old rows."""
        quarantined_df = self.rejected().select("record").distinct()
        return lookup_join(
            rejected_df.select("reason", "record"),
            quarantined_df,
            ["record"],
            "left_anti",
        )

    def append(
        self,
        df: DataFrame,
        cursors: Cursors | None = None,
        released: DataFrame | None = None,
    ) -> None:
        """Append rows whose keys are not stored yet, and clear the ``released`` pending rows (all by default)."""
        self._commit(df, self._folders(LOADED, REJECTED), cursors, released)

    def upsert(
        self,
        df: DataFrame,
        cursors: Cursors | None = None,
        released: DataFrame | None = None,
    ) -> None:
        """Like `append`, but replace rows with matching keys. Updated rows must keep their existing ``id``."""
        self._commit(
            df, self._folders(LOADED, REJECTED), cursors, released, may_overwrite=True
        )

    def requeue(self, df: DataFrame) -> None:
        """Like `append`, but replace the entire quarantine with the rejected rows in ``df``."""
        self._commit(df, self._folders(LOADED, PENDING, RELEASED))

    def replace(
        self,
        df: DataFrame,
        periods: Collection[date] | None = None,
        cursors: Cursors | None = None,
    ) -> None:
        """Overwrite the whole table, or only ``periods``. Listed periods with no rows in ``df`` become empty."""
        target_periods = {str(period) for period in periods or ()}
        retained = [
            name
            for name in self.progress.folders
            if _parse_partition_value(name, "period") not in target_periods
        ]
        self._commit(df, [] if periods is None else retained, cursors)

    def compact(self) -> None:
        """Rewrite the table as a single batch to reduce the file count and drop superseded rows."""
        loaded_df = self.read()
        if self.spec.key:
            # Cluster rows by their original batch to preserve time-based data skipping.
            loaded_df = loaded_df.repartitionByRange("load_batch", *self.spec.key)
        quarantined_df = self._scan(
            REJECTED, f"{self.spec.stored_columns}, {_OUTCOME_SCHEMA}"
        )
        self._commit(
            union_by_name([loaded_df, quarantined_df, self.pending()]),
            [],
            keep_load_batch=True,
        )

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders, which a retention job may delete once their readers finish."""
        unreferenced = sorted(set(self._find("batch=*")) - set(self.progress.folders))
        return [
            self._path(folder)
            for folder in unreferenced
            if _parse_batch_number(folder) < self.progress.batch
        ]

    def _commit(
        self,
        df: DataFrame,
        retained_folders: list[str],
        cursors: Cursors | None = None,
        released: DataFrame | None = None,
        *,
        may_overwrite: bool = False,
        keep_load_batch: bool = False,
    ) -> None:
        """Write ``df`` as a new batch, then commit the progress record that makes it visible."""
        if released is not None:
            df = union_by_name(
                [df, released.select(*self.spec.key, lit("").alias("waiting_for"))]
            )
            retained_folders = self.progress.folders
        old_progress = self.progress
        last_batch_folder = (
            self.layer.folder.find_last(f"{self.spec.name}/batch=*") or "batch=0"
        )
        batch = max(old_progress.batch, _parse_batch_number(last_batch_folder)) + 1
        batch_df = df if keep_load_batch else df.withColumn("load_batch", lit(batch))
        stats = self._write(batch_df, batch, cursors or {})

        # A batch with only new ids updates no existing rows, so reads need no extra deduplication.
        has_existing_id = any(
            row_id <= old_progress.last_id for row_id in stats.id_range
        )
        batch_has_updates = may_overwrite and has_existing_id and not self.is_empty
        new_progress = replace(
            old_progress,
            cursors=old_progress.cursors | stats.cursors,
            last_id=max([old_progress.last_id, *stats.id_range]),
            rows_written=stats.counts[LOADED]
            + (old_progress.rows_written if retained_folders else 0),
            has_updates=batch_has_updates
            or (old_progress.has_updates and bool(retained_folders)),
            folders=retained_folders + self._find(_format_batch_folder(batch)),
        )
        if new_progress != old_progress:
            self._save(replace(new_progress, batch=batch, layout=self.spec.to_layout()))
            log.info("%s, batch %d: %s", self.spec.name, batch, stats.counts)

    def _write(self, df: DataFrame, batch: int, cursors: Cursors) -> _BatchWriteStats:
        """Write one batch folder, collecting progress metrics with an `Observation` to avoid a second pass."""
        input_types = dict(df.dtypes)
        target_types = column_types(f"{self.spec.stored_columns}, {_OUTCOME_SCHEMA}")
        padded_df = df.withColumns(
            {
                name: lit(None)
                for name in column_types(_OUTCOME_SCHEMA)
                if name not in input_types
            }
        )
        columns = [
            name if input_types.get(name) == dtype else _build_cast_expr(name, dtype)
            for name, dtype in target_types.items()
        ]
        partition_exprs = {"outcome": _OUTCOME_EXPR} | (
            {"period": self.spec.period} if self.spec.period else {}
        )
        output_df = padded_df.selectExpr(
            *columns, *[f"{expr} AS {name}" for name, expr in partition_exprs.items()]
        )

        loaded_id_expr = (
            f"if(outcome = '{LOADED}', {'id' if 'id' in target_types else 0}, NULL)"
        )
        metrics = [
            F.expr(f"count_if(outcome = '{outcome}') AS {outcome}")
            for outcome in OUTCOMES
        ]
        metrics += [
            F.expr(f"min({loaded_id_expr}) AS first_id"),
            F.expr(f"max({loaded_id_expr}) AS last_id"),
        ]
        metrics += [
            cursor.alias(name)
            for name, cursor in cursors.items()
            if isinstance(cursor, Column)
        ]
        observation = Observation()
        if self.spec.buckets:
            output_df = output_df.hint("rebalance", *self.spec.key)
        observed_df = output_df.observe(observation, *metrics)
        writer = observed_df.write.option("compression", "zstd").partitionBy(
            *partition_exprs
        )
        if self.spec.buckets:
            write_bucketed(
                self.layer.spark,
                writer,
                self.spec,
                self._path(_format_batch_folder(batch)),
            )
        else:
            writer.parquet(self._path(_format_batch_folder(batch)))

        metric_values = observation.get
        resolved_cursors = {
            name: metric_values.get(name, cursor) for name, cursor in cursors.items()
        }
        return _BatchWriteStats(
            counts={outcome: metric_values[outcome] for outcome in OUTCOMES},
            id_range=(
                (metric_values["first_id"], metric_values["last_id"])
                if metric_values[LOADED]
                else ()
            ),
            cursors={
                name: cursor
                for name, cursor in resolved_cursors.items()
                if cursor is not None
            },
        )

    def _save(self, progress: Progress) -> None:
        if self.layer.progress.latest(self.spec.name).batch != self.progress.batch:
            raise RuntimeError(
                f"{self.spec.name} was changed by another writer during this load."
            )
        self.layer.progress.save(self.spec.name, progress)
        self.progress = progress

    def _scan(
        self,
        outcome: str,
        schema: str,
        after_batch: int = 0,
        period: date | None = None,
    ) -> DataFrame:
        folders = [
            name
            for name in self._folders(outcome)
            if _parse_batch_number(name) > after_batch
        ]
        paths = [
            self._path(name)
            for name in folders
            if period is None or _parse_partition_value(name, "period") == str(period)
        ]
        if not paths:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
            return self.layer.spark.createDataFrame([], schema).limit(0)
        if self.spec.buckets and outcome == LOADED:
            df = read_bucketed(
                self.layer.spark,
                self.spec,
                self.layer.folder.path(self.spec.name),
                folders,
            )
        else:
            df = self.layer.spark.read.schema(schema).parquet(*paths)
        return df.filter(col("load_batch") > after_batch) if after_batch else df

    def _current(self, df: DataFrame, after_batch: int = 0) -> DataFrame:
        """Drop superseded rows. The oldest batch (most of the table after compaction) cannot supersede any."""
        batches = {
            batch
            for batch in map(_parse_batch_number, self._folders(LOADED))
            if batch > after_batch
        }
        if not self.progress.has_updates or len(batches) < 2:
            return df
        return self._unless_later(
            df, self._scan(LOADED, self.spec.stored_columns, min(batches))
        )

    def _unless_later(self, df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Drop rows whose key is in a later batch of ``updates_df``. Unlike a window, this allows filter pushdown."""
        update_keys_df = updates_df.select(
            *[
                col(name).alias(f"_later_{name}")
                for name in (*self.spec.key, "load_batch")
            ]
        )
        key_conditions = [col(name) == col(f"_later_{name}") for name in self.spec.key]
        return df.join(
            update_keys_df,
            [*key_conditions, col("load_batch") < col("_later_load_batch")],
            "left_anti",
        )

    def _folders(self, *outcomes: str) -> list[str]:
        return [
            folder
            for folder in self.progress.folders
            if _parse_partition_value(folder, "outcome") in outcomes
        ]

    def _find(self, batch_glob: str) -> list[str]:
        pattern = f"{self.spec.name}/{batch_glob}/outcome=*" + (
            "/period=*" if self.spec.period else ""
        )
        return [
            folder.removeprefix(f"{self.spec.name}/")
            for folder in self.layer.folder.find(pattern)
        ]

    def _path(self, folder: str) -> str:
        return self.layer.folder.path(f"{self.spec.name}/{folder}")


def _parse_partition_value(folder: str, partition_column: str) -> str | None:
    return dict(
        segment.split("=", 1) for segment in folder.split("/") if "=" in segment
    ).get(partition_column)


def _parse_batch_number(folder: str) -> int:
    return int(_parse_partition_value(folder, "batch"))


def _format_batch_folder(batch: int) -> str:
    return f"batch={batch:09d}"


def _build_cast_expr(column: str, dtype: str) -> str:
    """Build a SQL cast that tolerates rejected rows, whose uncastable values are kept only in ``record``."""
    return f"if(reason IS NULL, cast({column} AS {dtype}), try_cast({column} AS {dtype})) AS {column}"
