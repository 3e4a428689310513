-- The staged orders that break no rule of the order dimension.
SELECT * FROM shred_order_header WHERE order_status IS NOT NULL AND year(order_ts) BETWEEN 2022 AND 2499
