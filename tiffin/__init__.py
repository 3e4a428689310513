"""Tiffin: an incremental warehouse and settlement engine for food delivery, built on PySpark."""

__version__ = "0.1.0"
