-- The valid records after the first cursor, numbered within their order from the one that staging keeps.
SELECT
    order_id, order_ts, delivery_id, courier_id, address, delivery_ts, rate, order_sum, tip_sum, fetched_at,
    row_number() OVER (
        PARTITION BY order_id
        ORDER BY fetched_at, order_ts, delivery_id, courier_id, address, delivery_ts, rate,
            order_sum NULLS LAST, tip_sum NULLS LAST
    ) AS place
FROM screened_deliveries
WHERE reasons = '' AND order_ts > TIMESTAMP '2022-01-01'
