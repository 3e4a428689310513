"""Warehouse inspection and maintenance between loads."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tiffin.operators.merge import union_by_name, count_rows
from tiffin.plans.tables import Layers
from tiffin.storage import Table


def status(layers: Layers) -> DataFrame:
    """Return one row per table with its stored, rejected and pending row counts, latest batch and cursors."""
    cursors = union_by_name(layer.progress.current() for layer in layers).select(
        "job", "batch", "time_cursors", "id_cursors"
    )
    counts = [_row_counts(table) for table in _tables(layers)]
    return (
        union_by_name(counts).join(cursors, "job").orderBy("job") if counts else cursors
    )


def register_views(layers: Layers) -> None:
    """Register the current snapshot of each table as a temporary view with the table's name.

    Quarantined and pending rows are registered with the suffixes ``_rejected`` and ``_pending``.
    """
    for table in _tables(layers):
        table.published().createOrReplaceTempView(table.spec.name)
        table.rejected().createOrReplaceTempView(f"{table.spec.name}_rejected")
        table.pending().createOrReplaceTempView(f"{table.spec.name}_pending")


def compact(layers: Layers) -> list[str]:
    """Compact each table that has multiple batches, and return all unused folders."""
    unused_folders = []
    for table in _tables(layers):
        if table.batch_count > 1:
            table.compact()
        unused_folders += table.unused_folders()
    return unused_folders


def _row_counts(table: Table) -> DataFrame:
    counts = count_rows(
        rows_stored=table.read(),
        rows_rejected=table.rejected(),
        rows_pending=table.pending(),
    )
    return counts.withColumn("job", lit(table.spec.name))


def _tables(layers: Layers) -> Iterator[Table]:
    for layer in layers:
        yield from layer.tables()
