SELECT
    restaurant_key, CAST(settled_at AS DATE) AS settlement_date, count(*) AS orders_count,
    count(DISTINCT order_key) AS distinct_orders,
    sum(total_sum) AS orders_total_sum,
    sum(bonus_payment) AS orders_bonus_payment_sum,
    sum(bonus_grant) AS orders_bonus_granted_sum,
    round(sum(total_sum) * 0.25, 2) AS order_processing_fee,
    round(sum(total_sum) * 0.75 - sum(bonus_payment), 2) AS restaurant_reward_sum,
    restaurant_reward_sum >= 0 AS payable
FROM closed_sales
GROUP BY 1, 2
