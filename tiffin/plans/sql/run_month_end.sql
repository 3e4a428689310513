SELECT
    'courier' AS payee_type, courier_key AS payee_key, courier_name AS payee_name, orders_count,
    orders_total_sum, order_processing_fee, courier_reward_sum AS payout
FROM mart_courier_ledger
UNION ALL
SELECT
    'restaurant', restaurant_key, restaurant_name, orders_count, orders_total_sum, order_processing_fee,
    restaurant_reward_sum
FROM mart_restaurant_settlement
