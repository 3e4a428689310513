"""Domain-agnostic DataFrame transformations.

Each operator handles data skew, where a single key accounts for a large share of the rows.
"""
