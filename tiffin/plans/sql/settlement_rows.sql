-- The first settlement, run on 2024-02-10 at 08:30, before any row is rejected.
SELECT
    restaurant_key, restaurant_name, DATE '2024-02-10' AS settlement_date, count(*) AS orders_count,
    sum(total_sum) AS orders_total_sum,
    sum(bonus_payment) AS orders_bonus_payment_sum,
    sum(bonus_grant) AS orders_bonus_granted_sum,
    round(sum(total_sum) * 0.25, 2) AS order_processing_fee,
    round(sum(total_sum) * 0.75 - sum(bonus_payment), 2) AS restaurant_reward_sum,
    [
        orders_total_sum, orders_bonus_payment_sum, orders_bonus_granted_sum, order_processing_fee,
        restaurant_reward_sum
    ] AS amounts
FROM closed_sales
JOIN dim_restaurants ON restaurant_id = restaurant_key
WHERE order_ts > TIMESTAMP '2022-01-01' AND order_ts <= TIMESTAMP '2024-02-10 08:30:00'
GROUP BY 1, 2
