SELECT
    'courier' AS payee_type, courier_key AS payee_key, make_date(settlement_year, settlement_month, 1) AS period_date,
    orders_count, orders_total_sum, courier_reward_sum AS amount_due
FROM courier_ledger_backfill
UNION ALL
SELECT 'restaurant', restaurant_key, settlement_date, orders_count, orders_total_sum, restaurant_reward_sum
FROM restaurant_settlement_backfill
