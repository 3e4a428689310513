-- The staged deliveries with a believable duration.
SELECT *, (epoch_us(delivery_ts) - epoch_us(order_ts)) / 6e7 AS minutes
FROM stg_deliveries
WHERE delivery_ts > order_ts AND delivery_ts <= order_ts + INTERVAL 24 HOUR
