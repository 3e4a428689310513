SELECT
    date_trunc('hour', order_date) AS hour_start, count(DISTINCT event_id) AS event_count,
    count(*) AS line_count, coalesce(sum(total_sum), 0) AS total_sum,
    coalesce(sum(bonus_payment), 0) AS bonus_payment,
    count(DISTINCT event_id) FILTER (event_ts > order_date + INTERVAL 24 HOUR) AS late_events
FROM flatten_product_payments
WHERE order_date IS NOT NULL
GROUP BY 1
