WITH gaps (table_name, row_key, columns, missing) AS (
    SELECT
        'order_docs', object_id, ['restaurant.id', 'order_user.id', 'order_date', 'final_status', 'update_ts'],
        [restaurant.id IS NULL, order_user.id IS NULL, order_date IS NULL, final_status IS NULL, update_ts IS NULL]
    FROM order_docs
    UNION ALL
    SELECT
        'restaurant_docs', object_id, ['restaurant_name', 'update_ts'], [restaurant_name IS NULL, update_ts IS NULL]
    FROM restaurant_docs
    UNION ALL
    SELECT
        'delivery_feed', order_id,
        ['order_id', 'order_ts', 'delivery_id', 'courier_id', 'address', 'delivery_ts', 'rate'],
        [field IS NULL FOR field IN [order_id, order_ts, delivery_id, courier_id, address, delivery_ts, rate]]
    FROM delivery_feed
    UNION ALL
    SELECT 'courier_feed', courier_id, ['courier_id', 'courier_name'], [courier_id IS NULL, courier_name IS NULL]
    FROM courier_feed
    UNION ALL
    SELECT
        'bonus_outbox', CAST(id AS VARCHAR), ['event_ts', 'event_type', 'event_value'],
        [event_ts IS NULL, event_type IS NULL, event_value IS NULL]
    FROM bonus_outbox
    UNION ALL
    SELECT 'bonus_users', CAST(id AS VARCHAR), ['order_user_id'], [order_user_id IS NULL] FROM bonus_users
)
SELECT table_name, column_name, row_key, count(*) AS row_count
FROM (SELECT table_name, row_key, unnest(columns) AS column_name, unnest(missing) AS is_missing FROM gaps)
WHERE is_missing
GROUP BY ALL
