SELECT
    delivery.order_id, courier_id, delivery_ts, count(DISTINCT event_id) AS payment_count,
    min(event_id) AS first_event_id
FROM stg_deliveries AS delivery
LEFT JOIN flatten_product_payments AS line
    ON line.order_id = delivery.order_id
    AND event_ts BETWEEN delivery_ts - INTERVAL 24 HOUR AND delivery_ts + INTERVAL 24 HOUR
GROUP BY ALL
