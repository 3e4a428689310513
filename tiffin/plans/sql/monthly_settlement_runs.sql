-- Runs on the 10th of January, February and March 2024. The first one settles all earlier orders too.
WITH periods AS (
    SELECT
        restaurant_key, restaurant_name,
        greatest(CAST(settled_at AS DATE), DATE '2024-01-10') AS settlement_date,
        count(*) AS orders_count,
        sum(total_sum) AS orders_total_sum,
        sum(bonus_payment) AS orders_bonus_payment_sum,
        sum(bonus_grant) AS orders_bonus_granted_sum,
        round(sum(total_sum) * 0.25, 2) AS order_processing_fee,
        round(sum(total_sum) * 0.75 - sum(bonus_payment), 2) AS restaurant_reward_sum
    FROM closed_sales
    JOIN dim_restaurants ON restaurant_id = restaurant_key
    WHERE order_ts > TIMESTAMP '2022-01-01' AND order_ts <= TIMESTAMP '2024-03-10 08:30:00'
    GROUP BY 1, 2, 3
)
SELECT
    restaurant_key, restaurant_name, settlement_date, orders_count,
    CAST(COLUMNS('.*_(sum|fee)') AS DECIMAL(14, 2)) AS '\0'
FROM periods
WHERE length(restaurant_name) <= 255
    AND restaurant_reward_sum >= 0
    AND greatest(orders_total_sum, orders_bonus_granted_sum) <= 999999999999.99
