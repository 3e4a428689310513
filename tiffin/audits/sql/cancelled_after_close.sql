SELECT
    order_key, restaurant_key, order_ts, update_ts AS cancelled_ts, count(*) AS line_count,
    sum(sale.total_sum) AS total_sum,
    round(sum(sale.total_sum) * 0.75 - sum(sale.bonus_payment), 2) AS reward_to_recover
FROM closed_sales AS sale
JOIN latest_orders ON object_id = order_key
WHERE final_status = 'CANCELLED'
GROUP BY ALL
