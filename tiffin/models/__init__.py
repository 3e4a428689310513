"""Statistical models of orders, deliveries and payouts, fitted on the cluster.

Per-restaurant, per-courier and per-user parameters stay in DataFrames. Only a few global values, such as
regression coefficients, are collected to the driver.
"""

from datetime import datetime

# Default time-based train/test split: models train on data before this timestamp.
DEFAULT_CUTOFF = datetime(2024, 3, 1)
