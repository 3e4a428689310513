"""Parquet tables with atomic batch commits, so interrupted loads can be retried safely."""

from tiffin.storage.increment import Increment
from tiffin.storage.spec import TableSpec
from tiffin.storage.table import Layer, Table

__all__ = ["Increment", "Layer", "Table", "TableSpec"]
