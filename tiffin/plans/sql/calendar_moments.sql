-- The second of every staged order (role 0) and delivery (role 1).
SELECT 0 AS special_mark, object_id AS order_key, date_trunc('second', order_date) AS ts FROM first_orders
UNION ALL
SELECT 1, order_id, date_trunc('second', delivery_ts) FROM stg_deliveries
