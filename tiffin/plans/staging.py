"""The eight loads that ingest new source rows into the staging layer.

Each load casts and validates its rows, quarantines invalid ones, deduplicates by key and inserts the keys
missing from the table. Loads are therefore idempotent, and cursors only avoid rereading processed rows.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when, xxhash64

from tiffin.functions.calendar import INITIAL_CURSOR, timestamp_ntz_literal
from tiffin.operators.conform import TargetColumn, conform_to_schema
from tiffin.operators.constraints import (
    ConstraintViolation,
    OnViolation,
    Rule,
    passes_all_rules,
    enforce_constraints,
    required,
    validate_rows,
)
from tiffin.operators.cursors import (
    FIRST_ID_CURSOR,
    Cursor,
    is_after_cursor,
    high_water_mark,
)
from tiffin.operators.documents import serialise_payload
from tiffin.operators.ids import assign_row_ids
from tiffin.operators.joins import prefilter_by_keys
from tiffin.operators.merge import (
    first_per_key,
    insert_if_absent,
    last_per_key,
    split_merge_candidates,
    union_by_name,
    upsert,
)
from tiffin.plans import tables
from tiffin.plans.options import DEFAULT_OPTIONS, CursorMode, LoadOptions, OnConflict
from tiffin.session import columnar_copy, materialize, run_concurrently
from tiffin.sources.delivery_api import typed_deliveries
from tiffin.sources.document_export import envelopes_of_unknown_shape, parse_documents
from tiffin.sources.feeds import FEED_SCHEMAS
from tiffin.sources.relational import JdbcTable, read_incremental
from tiffin.storage import Layer, Table, TableSpec
from tiffin.storage.spec import column_types
from tiffin.storage.table import Cursors

log = logging.getLogger(__name__)

Source = DataFrame | JdbcTable

# Allowed clock skew: how far a source timestamp may be ahead of the poll time, including time zone offsets.
CLOCK_TOLERANCE = timedelta(days=1)

# Row count at which shuffling all large rows starts to cost more than isolating those with duplicate keys.
LARGE_BATCH = 100_000

# Rejected rows above the maximum stored id are reread. This cursor prevents quarantining them again.
_LAST_REJECTED_ID = "last_rejected_id"


@dataclass(frozen=True)
class StagingLoad:
    """Configuration and transformations for loading one feed into one staging table.

    Attributes:
        table: the target table spec.
        feed: the name of the source feed.
        columns: the target columns for a relational source, mapped by position.
        parse: the function that parses a text feed into typed columns.
        id_column: the source id column, if the cursor is the maximum stored id.
        time_column: the source timestamp column, if the cursor is time-based.
        time_is_text: whether the unparsed feed has that timestamp as a string that sorts chronologically.
        arrival_column: the arrival timestamp column, if the cursor can track that instead.
        first_by: the sort columns that select the first row per key, if keys can be duplicated.
        payload: the columns that are serialised into one JSON object.
        is_document: whether a later version may overwrite the first in update mode.
        inherits: the job's name in a legacy deployment, whose cursor this load can resume from.
        is_bulky: whether rows are large and most keys are unique.
    """

    table: TableSpec
    feed: str
    columns: tuple[TargetColumn, ...] = ()
    parse: Callable[[DataFrame], DataFrame] | None = None
    id_column: str | None = None
    time_column: str | None = None
    time_is_text: bool = False
    arrival_column: str | None = None
    first_by: tuple[str, ...] = ()
    payload: tuple[str, ...] = ()
    is_document: bool = False
    inherits: str | None = None
    is_bulky: bool = False

    @property
    def rules(self) -> tuple[Rule, ...]:
        """Validation rules for typed rows. A failed cast is reported as ``misfit_*``, not as missing."""
        column_names = [column.name for column in self.columns]
        cast_rules = [
            Rule(f"misfit_{name}", f"{name} IS NOT NULL OR raw.{name} IS NULL")
            for name in column_names
        ]
        raw_not_null_rules = {
            rule: Rule(rule.name, f"raw.{rule.holds}")
            for rule in required(*column_names)
        }
        return (
            *cast_rules,
            *[raw_not_null_rules.get(rule, rule) for rule in self.table.rules],
        )

    def typed(self, source_df: DataFrame) -> DataFrame:
        """Cast source rows to the target types, preserving each original row in ``raw``."""
        if self.columns:
            return conform_to_schema(source_df, self.columns, raw="raw").drop("misfits")
        df = source_df.withColumn(
            "raw", struct(*source_df.drop("reason", "record").columns)
        )
        return self.parse(df) if self.parse else df

    def parsed(self, source_df: DataFrame) -> DataFrame:
        """Return a text feed's `typed` rows for reuse across passes, with ``raw`` only on invalid rows."""
        return self.typed(source_df).withColumn(
            "raw", when(~passes_all_rules(self.rules), col("raw"))
        )

    def after_start(self) -> Column:
        """Return a predicate for typed rows after the initial cursor, where warehouse history begins."""
        if self.id_column:
            return is_after_cursor(self.id_column, FIRST_ID_CURSOR)
        return (
            is_after_cursor(self.time_column, INITIAL_CURSOR)
            if self.time_column
            else lit(True)
        )

    def eligible(self, typed_df: DataFrame) -> DataFrame:
        """Return valid rows after the initial cursor, including all versions and duplicates."""
        return typed_df.filter(passes_all_rules(self.rules) & self.after_start()).drop(
            "raw"
        )

    def versions(self, source_df: DataFrame) -> DataFrame:
        """Cast a raw source and return its eligible rows."""
        return self.eligible(self.typed(source_df))

    def rejects(self, typed_df: DataFrame) -> DataFrame:
        """Return invalid rows of any age, with their rejection reason and raw values.

        Rows already rejected by a reader, such as a corrupt file, keep their original reason and record.
        """
        invalid_df = typed_df.filter(~passes_all_rules(self.rules))
        if "reason" not in typed_df.columns:
            return validate_rows(invalid_df, self.rules, col("raw"))
        rejected_df = validate_rows(
            invalid_df.withColumn("read", struct("reason", "record")),
            self.rules,
            col("raw"),
        )
        return rejected_df.withColumns(
            {name: coalesce(f"read.{name}", name) for name in ("reason", "record")}
        )

    def first_rows(self, eligible_df: DataFrame) -> DataFrame:
        """Deduplicate by key if ``first_by`` is set, keeping the first row in that order."""
        return (
            first_per_key(eligible_df, self.table.key, self.first_by)
            if self.first_by
            else eligible_df
        )

    def with_tied_lines(self, typed_df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Restore the dropped raw line, ``doc``, for `parsed` documents that need it as a tiebreaker.

        The line only breaks ties between different payloads with the same key, timestamp and poll. Those
        documents are reread from ``source_df`` and appended. A null ``doc`` never wins a tie, so
        deduplication selects one of the reread rows.
        """
        poll_column = self.arrival_column
        payload_hash = xxhash64("object_value")
        version_hash = xxhash64(*self.table.key, self.time_column)
        version_groups = self.eligible(typed_df).groupBy(
            poll_column, version_hash.alias("_version")
        )
        ties_df = materialize(
            version_groups.agg(
                (F.min(payload_hash) < F.max(payload_hash)).alias("unlike")
            ).filter("unlike")
        )
        typed_df = typed_df.withColumn("doc", lit(None).cast("string"))
        if ties_df.isEmpty():
            return typed_df
        reparsed_df = self.parsed(
            prefilter_by_keys(source_df, ties_df.select(poll_column).distinct())
        ).filter(passes_all_rules(self.rules))
        tied_docs_df = prefilter_by_keys(
            reparsed_df.withColumn("_version", version_hash),
            ties_df.select(poll_column, "_version"),
        )
        return union_by_name([typed_df, materialize(tied_docs_df.drop("_version"))])

    def opened(self, staged_df: DataFrame) -> DataFrame:
        """Deserialise the payload of staged rows into typed columns, if its schema is known."""
        if not self.payload:
            return staged_df
        types = column_types(FEED_SCHEMAS[self.feed])
        schema = ", ".join(f"{name} {types[name]}" for name in self.payload)
        return parse_documents(staged_df.drop(*self.payload), schema)


RANKS = StagingLoad(
    tables.STG_RANKS,
    "bonus_ranks",
    columns=(
        TargetColumn("id", "bigint"),
        TargetColumn("rank_name", "string"),
        TargetColumn("bonus_percent", "decimal(19,5)", default=0),
        TargetColumn("min_payment_threshold", "decimal(19,5)", default=0),
    ),
    id_column="id",
)
MEMBERS = StagingLoad(
    tables.STG_MEMBERS,
    "bonus_users",
    columns=(
        TargetColumn("source_id", "bigint"),
        TargetColumn("order_user_id", "string"),
    ),
    id_column="source_id",
)
EVENTS = StagingLoad(
    tables.STG_EVENTS,
    "bonus_outbox",
    columns=(
        TargetColumn("id", "bigint"),
        TargetColumn("event_ts", "timestamp_ntz"),
        TargetColumn("event_type", "string"),
        TargetColumn("event_value", "string"),
    ),
    id_column="id",
    arrival_column="event_ts",
    is_bulky=True,
)
ORDERS = StagingLoad(
    tables.STG_ORDERS,
    "order_docs",
    time_column="update_ts",
    arrival_column="fetched_at",
    first_by=("fetched_at", "update_ts"),
    payload=(
        "restaurant",
        "order_date",
        "order_user",
        "order_items",
        "bonus_payment",
        "statuses",
        "final_status",
    ),
    is_document=True,
    inherits="ordersystem_orders",
    is_bulky=True,
)
RESTAURANTS = StagingLoad(
    tables.STG_RESTAURANTS,
    "restaurant_docs",
    time_column="update_ts",
    arrival_column="fetched_at",
    first_by=("fetched_at", "update_ts"),
    payload=("restaurant_name", "menu"),
    is_document=True,
    inherits="ordersystem_restaurants",
)
USERS = StagingLoad(
    tables.STG_USERS,
    "user_export",
    parse=envelopes_of_unknown_shape,
    time_column="update_ts",
    arrival_column="fetched_at",
    first_by=("fetched_at", "update_ts", "doc"),
    is_document=True,
    inherits="ordersystem_users",
)
COURIERS = StagingLoad(
    tables.STG_COURIERS,
    "courier_feed",
    arrival_column="fetched_at",
    first_by=("fetched_at", "courier_name"),
)
DELIVERIES = StagingLoad(
    tables.STG_DELIVERIES,
    "delivery_feed",
    parse=typed_deliveries,
    time_column="order_ts",
    time_is_text=True,
    arrival_column="fetched_at",
    first_by=(
        "fetched_at",
        "order_ts",
        "delivery_id",
        "courier_id",
        "address",
        "delivery_ts",
        "rate",
        "order_sum",
        "tip_sum",
    ),
    inherits="delivery",
)
LOADS = (RANKS, MEMBERS, EVENTS, ORDERS, RESTAURANTS, USERS, COURIERS, DELIVERIES)

# Variants that load the same tables from landed files. They assume no payload schema and never read old polls.
EXPORTED_ORDERS = replace(
    ORDERS,
    parse=partial(envelopes_of_unknown_shape, order_date="date"),
    first_by=USERS.first_by,
    payload=(),
)
EXPORTED_RESTAURANTS = replace(
    RESTAURANTS, parse=envelopes_of_unknown_shape, first_by=USERS.first_by, payload=()
)
REPORTED_DELIVERIES = replace(DELIVERIES, time_is_text=False)
LANDED_LOADS = (
    RANKS,
    MEMBERS,
    EVENTS,
    EXPORTED_ORDERS,
    EXPORTED_RESTAURANTS,
    USERS,
    COURIERS,
    REPORTED_DELIVERIES,
)


class StagingRun:
    """A single run of a load into ``table``, resuming from the ``cursors`` saved by the previous run."""

    def __init__(
        self, load: StagingLoad, table: Table, options: LoadOptions = DEFAULT_OPTIONS
    ):
        self.load = load
        self.table = table
        self.options = options
        self.cursors = table.progress.cursors or self._inherited_cursors()
        self._batch_before = table.progress.batch
        self._by_arrival = (
            options.follow is CursorMode.ARRIVAL and load.arrival_column is not None
        )

    def take_new(self, source: Source) -> None:
        """Load ``source`` incrementally, saving the new cursors after the rows are written."""
        load = self.load
        if load.id_column and (isinstance(source, JdbcTable) or not self._by_arrival):
            self._take_above_id(source)
        elif load.time_column or load.id_column:
            self._take_after_time(source)
        else:
            self.take_all(source)

    def take_all(self, source_df: DataFrame) -> None:
        """Load all of ``source_df``, ignoring saved cursors, e.g. for a snapshot or streaming micro-batch."""
        typed_df = self.load.typed(source_df)
        self._merge(self.load.eligible(typed_df), self.load.rejects(typed_df), {})

    def added(self) -> DataFrame:
        """Return the rows written by this run."""
        return self.table.read(after_batch=self._batch_before)

    def account_for(self, source_df: DataFrame) -> DataFrame:
        """Return one row that reconciles ``source_df`` into rejected, old, duplicate and loaded counts."""
        is_new = self._after_cursors() & self.load.after_start()
        # An id-based load never reads rows at or below its cursor, so it cannot validate them.
        should_validate = is_new if self.load.id_column else lit(True)
        status = (
            when(should_validate & ~passes_all_rules(self.load.rules), "rejected")
            .when(is_new, "new")
            .otherwise("old")
        )
        status_df = self.load.typed(source_df).select(status.alias("fate"))
        return union_by_name(
            [status_df, self.added().select(lit("loaded").alias("fate"))]
        ).selectExpr(
            f"'{self.load.table.name}' AS job",
            "count_if(fate <> 'loaded') AS rows_read",
            "count_if(fate = 'rejected') AS rows_rejected",
            "count_if(fate = 'old') AS rows_old",
            "count_if(fate = 'new') - count_if(fate = 'loaded') AS rows_repeated",
            "count_if(fate = 'loaded') AS rows_loaded",
        )

    @property
    def _overwrites(self) -> bool:
        return self.load.is_document and self.options.on_conflict is OnConflict.UPDATE

    def _inherited_cursors(self) -> dict[str, datetime]:
        cursor_table = self.table.layer.table(tables.INHERITED_CURSORS)
        if cursor_table.is_empty or self.load.inherits is None:
            return {}
        cursor = high_water_mark(
            cursor_table.read().filter(col("job") == self.load.inherits),
            "cursor_before",
        )
        return {self.load.time_column: cursor} if cursor else {}

    def _resume_from(self, column: str) -> Cursor:
        cursor = self.cursors[column]
        return (
            cursor - self.options.lookback if isinstance(cursor, datetime) else cursor
        )

    def _beyond_cursor(self, column: str | None) -> Column:
        return (
            is_after_cursor(column, self._resume_from(column))
            if column in self.cursors
            else lit(True)
        )

    def _after_cursors(self) -> Column:
        """Return a predicate for rows that are new by source id or timestamp, or by arrival if tracked."""
        after_source_cursor = self._beyond_cursor(
            self.load.id_column or self.load.time_column
        )
        return (
            after_source_cursor | self._fetched_since(self.load.arrival_column)
            if self._by_arrival
            else after_source_cursor
        )

    def _fetched_since(self, cursor: str) -> Column:
        """Return a predicate for rows that arrived at or after a cursor.

        The bound is inclusive because the poll at the cursor may have only partially landed.
        """
        if cursor not in self.cursors:
            return lit(True)
        arrival_time = col(self.load.arrival_column)
        return arrival_time.isNull() | (
            arrival_time >= timestamp_ntz_literal(self._resume_from(cursor))
        )

    def _may_be_new(self) -> Column:
        """Return a pushdown predicate on unparsed rows that retains every new row, valid or invalid."""
        time_column = self.load.time_column
        if self.load.time_is_text and time_column in self.cursors:
            time_filter = col(time_column) >= self._resume_from(time_column).isoformat(
                " ", "seconds"
            )
        else:
            # A row cannot be fetched before it is written, so arrival time is an upper bound on source time.
            time_filter = self._fetched_since(time_column)
        return time_filter | self._fetched_since(self.load.arrival_column)

    def _take_above_id(self, source: Source) -> None:
        """Load rows above the maximum stored id in one pass. They cannot exist yet, so no join is needed."""
        load = self.load
        source_id = col(self.load.id_column)
        source_df = read_incremental(
            self.table.layer.spark,
            source,
            "id",
            self.cursors.get(load.id_column, FIRST_ID_CURSOR),
        )
        is_invalid = col("reason").isNotNull()
        is_quarantined = is_invalid & (
            source_id <= self.cursors.get(_LAST_REJECTED_ID, FIRST_ID_CURSOR)
        )
        validated_df = validate_rows(
            load.typed(source_df), load.rules, col("raw")
        ).filter(~is_quarantined)
        if self.cursors and validated_df.isEmpty():
            return
        enforce_constraints(validated_df, self.options.on_violation, load.table.name)
        self._write(
            validated_df,
            {
                _LAST_REJECTED_ID: self._raised(
                    _LAST_REJECTED_ID, when(is_invalid, source_id)
                )
            },
        )

    def _take_after_time(self, source_df: DataFrame) -> None:
        load = self.load
        if load.parse and load.arrival_column in self.cursors:
            self._take_typed(
                materialize(load.parsed(source_df.filter(self._may_be_new())))
            )
        elif load.parse and load.is_document:
            # Cursors, rejects and valid rows each need a pass. Materialize to avoid reparsing the full history.
            with columnar_copy(load.parsed(source_df).drop("doc")) as typed_df:
                self._take_typed(load.with_tied_lines(typed_df, source_df))
        else:
            self._take_typed(load.typed(source_df))

    def _take_typed(self, typed_df: DataFrame) -> None:
        load = self.load
        arrival_column = self.load.arrival_column
        incoming_df = load.eligible(typed_df).filter(self._after_cursors())
        # An invalid row may lack a source timestamp, so use arrival time to tell if it was already processed.
        rejected_df = load.rejects(typed_df).filter(
            self._fetched_since(arrival_column) | self._after_cursors()
        )

        max_exprs = [
            F.max(column).alias(column)
            for column in filter(None, [load.time_column, arrival_column])
        ]
        high_water_marks = incoming_df.agg(*max_exprs).first().asDict()
        self._check_runaway(
            high_water_marks.get(load.time_column), high_water_marks[arrival_column]
        )
        cursors = {
            name: max(value, self.cursors.get(name, value))
            for name, value in high_water_marks.items()
            if value
        }
        if cursors or not self.table.not_quarantined(rejected_df).isEmpty():
            self._merge(incoming_df, rejected_df, cursors)

    def _check_runaway(
        self, source_time: datetime | None, fetched_at: datetime | None
    ) -> None:
        """Warn or fail if a far-future timestamp would advance the cursor and cause rows to be skipped."""
        if (
            self._by_arrival
            or not (source_time and fetched_at)
            or source_time - fetched_at <= CLOCK_TOLERANCE
        ):
            return
        message = (
            f"{self.load.table.name}: a row takes the cursor to {source_time}, beyond the latest poll at "
            f"{fetched_at}. Rows before that time are passed over unless the load follows arrival."
        )
        if self.options.on_violation is OnViolation.FAIL:
            raise ConstraintViolation(message)
        log.warning(message)

    def _merge(
        self, incoming_df: DataFrame, rejected_df: DataFrame, cursors: Cursors
    ) -> None:
        """Deduplicate ``incoming_df``, insert new keys (upsert in update mode) and quarantine new rejects."""
        load, key = self.load, self.load.table.key
        new_rejects_df = enforce_constraints(
            self.table.not_quarantined(rejected_df),
            self.options.on_violation,
            load.table.name,
        )
        existing_df = self.table.read_for(incoming_df.select(*key))
        non_conflicting_dfs = []
        if load.is_bulky and incoming_df.count() >= LARGE_BATCH:
            *non_conflicting_dfs, incoming_df, existing_df = split_merge_candidates(
                existing_df, incoming_df, key
            )
        if self._overwrites:
            latest_df = last_per_key(
                incoming_df, key, (load.time_column, *load.first_by)
            )
            changes_df = upsert(existing_df, latest_df, key, newer=load.time_column)
        else:
            changes_df = insert_if_absent(
                existing_df, load.first_rows(incoming_df), key
            )
        changes_df = union_by_name([*non_conflicting_dfs, changes_df])
        self._write(
            union_by_name(
                [
                    (
                        serialise_payload(changes_df, load.payload)
                        if load.payload
                        else changes_df
                    ),
                    new_rejects_df,
                ]
            ),
            cursors,
        )

    def _write(self, validated_df: DataFrame, cursors: Cursors) -> None:
        id_column = self.load.id_column
        if id_column != "id":
            validated_df = assign_row_ids(
                validated_df, after=self.table.progress.last_id
            )
        if id_column:
            loaded_id = when(col("reason").isNull(), col(id_column))
            cursors = {**cursors, id_column: self._raised(id_column, loaded_id)}
        write = self.table.upsert if self._overwrites else self.table.append
        write(validated_df, cursors)

    def _raised(self, cursor: str, ids: Column) -> Column:
        """Return an aggregate that advances an id cursor to the maximum of ``ids`` in the written rows."""
        return greatest(F.max(ids), lit(self.cursors.get(cursor)))


def stage(
    load: StagingLoad,
    source: Source,
    layer: Layer,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> StagingRun:
    """Run one load, creating its table if it is missing."""
    layer.create(load.table)
    run = StagingRun(load, layer.table(load.table), options)
    run.take_new(source)
    return run


def stage_all(
    sources: Mapping[str, Source],
    layer: Layer,
    loads: Sequence[StagingLoad] = LOADS,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> list[StagingRun]:
    """Run the loads concurrently. A failure does not stop the other loads, and is raised once they finish."""

    def run_load(load: StagingLoad) -> StagingRun:
        return stage(load, sources[load.feed], layer, options)

    return list(
        run_concurrently(
            layer.spark, {load.table.name: partial(run_load, load) for load in loads}
        ).values()
    )
