"""Structured Streaming versions of the loads, which ingest feed files as they arrive in a landing zone."""
