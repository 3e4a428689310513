SELECT
    courier_key, courier_name, settlement_year, settlement_month, orders_count,
    CAST(COLUMNS('.*_(sum|avg|fee)') AS DECIMAL(14, 2)) AS '\0'
FROM ledger_rows
WHERE length(courier_name) <= 255
    AND len([amount FOR amount IN amounts IF amount BETWEEN 0 AND 999999999999.99]) = len(amounts)
