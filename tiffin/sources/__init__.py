"""Readers for the raw inputs: landed Parquet feeds, relational tables, document exports and API responses."""
