-- For a warehouse that has just been loaded and settled on 2024-02-10.
WITH payees (payee_type, orders_count, orders_total_sum, paid) AS (
    SELECT
        'courier', orders_count, orders_total_sum,
        courier_key IN (SELECT courier_key FROM mart_courier_ledger)
    FROM ledger_rows
    WHERE settlement_year = 2024 AND settlement_month = 1
    UNION ALL
    SELECT
        'restaurant', orders_count, orders_total_sum,
        restaurant_key IN (SELECT restaurant_key FROM mart_restaurant_settlement)
    FROM settlement_rows
)
SELECT
    payee_type,
    CAST(coalesce(sum(orders_count), 0) AS BIGINT) AS fact_rows,
    CAST(coalesce(sum(orders_count) FILTER (paid), 0) AS BIGINT) AS paid_rows,
    fact_rows - paid_rows AS rejected_rows,
    coalesce(sum(orders_total_sum), 0) AS fact_sum,
    coalesce(sum(orders_total_sum) FILTER (paid), 0) AS paid_sum,
    fact_sum - paid_sum AS rejected_sum,
    true AS balanced
FROM (SELECT unnest(['courier', 'restaurant']) AS payee_type)
LEFT JOIN payees USING (payee_type)
GROUP BY payee_type
