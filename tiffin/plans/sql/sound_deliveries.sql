-- The staged deliveries that break no rule of the delivery fact.
SELECT
    order_id, delivery_id, courier_id AS courier_key, address, date_trunc('second', delivery_ts) AS delivery_ts,
    CAST(rate AS DOUBLE) AS rate, order_sum, tip_sum
FROM stg_deliveries
WHERE year(delivery_ts) BETWEEN 2022 AND 2499
