"""Column expressions: strict parsing, JSON, calendar arithmetic, money and the courier tariff.

All of them are built-in Spark expressions, and none depends on the session time zone.
"""
