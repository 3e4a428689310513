"""Table specifications and schema helpers."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from functools import cache

from pyspark.sql.types import StructType

from tiffin.operators.constraints import Rule


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and constraints.

    Attributes:
        name: Table name, also used for its folder and the load that populates it.
        columns: User-facing columns, as DDL.
        key: Columns that uniquely identify a row.
        rules: Validation rules a row must pass to be loaded.
        bookkeeping: Metadata columns stored only for loads and audits, as DDL.
        period: For a mart, the SQL date expression used for partition overwrites.
        buckets: Number of buckets on the key, or 0 to disable bucketing.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    rules: tuple[Rule, ...] = ()
    bookkeeping: str = ""
    period: str | None = None
    buckets: int = 0

    @property
    def stored_columns(self) -> str:
        """The full schema of a loaded row, including metadata columns, as DDL."""
        return ", ".join(
            filter(None, [self.columns, self.bookkeeping, "load_batch int"])
        )

    def to_layout(self) -> str:
        """Serialize the metadata needed to read the table to JSON."""
        return json.dumps(asdict(replace(self, rules=())))

    @classmethod
    def from_layout(cls, layout: str) -> "TableSpec":
        """Deserialize a spec from the JSON produced by `to_layout`."""
        fields = json.loads(layout)
        return cls(**fields | {"key": tuple(fields["key"]), "rules": ()})


@cache
def column_types(ddl: str) -> Mapping[str, str]:
    """Parse ``ddl`` into an ordered mapping of column names to data types."""
    return {
        column.name: column.dataType.simpleString()
        for column in StructType.fromDDL(ddl)
    }
