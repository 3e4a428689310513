WITH payees (payee_type, payee_key, name, orders_count, amount) AS (
    SELECT 'courier', courier_key, courier_name, orders_count, unnest(amounts)
    FROM ledger_rows
    WHERE settlement_year = 2024 AND settlement_month = 1
    UNION ALL
    SELECT 'restaurant', restaurant_key, restaurant_name, orders_count, unnest(amounts) FROM settlement_rows
),
faults AS (
    SELECT
        payee_type, payee_key,
        unnest([
            CASE WHEN length(name) > 255 THEN 'name_too_long' END,
            CASE WHEN amount IS NULL THEN 'null_amount' END,
            CASE WHEN amount < 0 THEN 'negative_amount' END,
            CASE WHEN abs(amount) > 999999999999.99 THEN 'oversized_amount' END
        ]) AS rule_name,
        orders_count
    FROM payees
)
SELECT DISTINCT * FROM faults WHERE rule_name IS NOT NULL
