WITH versions AS (
    SELECT *, active_from = min(active_from) OVER (PARTITION BY product_id) AS is_first
    FROM append_product_versions
)
SELECT
    event_id, line_no, line.product_id, active_from, quantity, price, product_price AS menu_price,
    CAST(price - product_price AS DECIMAL(38, 2)) * quantity AS overcharge
FROM flatten_product_payments AS line
LEFT JOIN versions
    ON versions.product_id = line.product_id
    AND (active_from <= order_date AND order_date < active_to OR is_first AND order_date < active_from)
WHERE line.product_id IS NOT NULL AND order_date IS NOT NULL
