-- The ledger of every month before any row is rejected.
SELECT
    courier_id AS courier_key, courier_name, CAST(year(delivery_ts) AS INTEGER) AS settlement_year,
    CAST(month(delivery_ts) AS INTEGER) AS settlement_month, count(*) AS orders_count,
    round(sum(order_sum), 2) AS orders_total_sum,
    CAST(sign(sum(rate)) * ((200 * abs(sum(rate)) + count(*)) // (2 * count(*))) AS BIGINT) * 0.01 AS rate_avg,
    round(sum(order_sum) * 0.25, 2) AS order_processing_fee,
    round(sum(earned), 2) AS courier_order_sum,
    round(sum(tip_sum), 2) AS courier_tips_sum,
    round((sum(earned) + sum(tip_sum)) * 0.95, 2) AS courier_reward_sum,
    [orders_total_sum, order_processing_fee, courier_order_sum, courier_tips_sum, courier_reward_sum] AS amounts
FROM delivery_earnings
JOIN dim_couriers USING (courier_id)
WHERE year(delivery_ts) BETWEEN 2022 AND 2499
GROUP BY 1, 2, 3, 4
