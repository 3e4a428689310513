"""Audit jobs that report invalid, missing or late feed and warehouse data and its financial impact."""
