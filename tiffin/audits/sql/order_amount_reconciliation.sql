WITH amounts AS (
    SELECT order_key, final_status, items_total, events_total, delivery_total
    FROM (SELECT object_id AS order_key, final_status, items_total FROM latest_orders)
    FULL JOIN (
        SELECT order_id AS order_key, coalesce(sum(total_sum), 0) AS events_total
        FROM flatten_product_payments
        WHERE order_id IS NOT NULL
        GROUP BY order_id
    ) USING (order_key)
    FULL JOIN (
        SELECT order_id AS order_key, CAST(round(order_sum, 2) AS DECIMAL(38, 2)) AS delivery_total
        FROM stg_deliveries
    ) USING (order_key)
)
SELECT
    *,
    CASE
        WHEN items_total <> events_total OR items_total <> delivery_total OR events_total <> delivery_total
            THEN 'mismatch'
        WHEN items_total + events_total + delivery_total IS NULL THEN 'incomplete'
        ELSE 'match'
    END AS verdict
FROM amounts
