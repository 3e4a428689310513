WITH versions AS (
    SELECT *, active_from = min(active_from) OVER (PARTITION BY product_id) AS is_first FROM dim_products
)
SELECT
    event_id, line_no, order_id AS order_key, product_id AS product_key, active_from AS product_active_from,
    quantity, price, total_sum, bonus_payment, bonus_grant
FROM sound_lines
JOIN versions USING (product_id)
WHERE order_id IN (SELECT order_key FROM dim_orders)
    AND (active_from <= order_date AND order_date < active_to OR is_first AND order_date < active_from)
