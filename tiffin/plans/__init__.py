"""Warehouse ETL jobs: feeds to staging, staging to dimensions and facts, and facts to the payout marts."""
