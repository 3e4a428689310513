-- For a run on 2024-02-10.
SELECT * FROM courier_ledger_backfill WHERE settlement_year = 2024 AND settlement_month = 1
