"""Incremental reads of upstream tables, tracked by batch number."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tiffin.storage.spec import TableSpec
from tiffin.storage.table import Table


class Increment:
    """The batches in ``sources`` that have not yet been loaded into ``target``.

    Tracking batch numbers instead of event time ensures that late-arriving rows are never skipped. Commit
    ``cursors`` with the output to process every source row exactly once.
    """

    def __init__(self, target: Table, *sources: Table):
        self._inputs = {source.spec.name: source for source in sources}
        self._read_until = {
            name: target.progress.cursors.get(name, 0) for name in self._inputs
        }
        self.cursors = {
            name: source.progress.batch for name, source in self._inputs.items()
        }

    def __getitem__(self, spec: TableSpec) -> Table:
        """Return the source table snapshot this increment was created from."""
        return self._inputs[spec.name]

    def has_news(self, *specs: TableSpec) -> bool:
        """Return whether any given source has unprocessed batches. Checks all sources by default."""
        source_names = [spec.name for spec in specs] or self._inputs
        return any(self.cursors[name] > self._read_until[name] for name in source_names)

    def new_rows(self, spec: TableSpec) -> DataFrame:
        """Read a source's unprocessed rows, scanning only the new batch folders."""
        return self[spec].read(after_batch=self._read_until[spec.name])

    def is_old(self, spec: TableSpec) -> Column:
        """Return a predicate matching source rows processed by an earlier run."""
        return col("load_batch") <= self._read_until[spec.name]
