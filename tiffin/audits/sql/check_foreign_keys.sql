WITH orphans (relation, parent_key) AS (
    SELECT 'order_restaurant', restaurant_key
    FROM shred_order_header ANTI JOIN dim_restaurants ON restaurant_id = restaurant_key
    UNION ALL
    SELECT 'order_user', user_key FROM shred_order_header ANTI JOIN dim_users ON user_id = user_key
    UNION ALL
    SELECT 'order_time', strftime(order_ts, '%Y-%m-%d %H:%M:%S')
    FROM shred_order_header ANTI JOIN dim_timestamps ON ts = order_ts AND special_mark = 0
    UNION ALL
    SELECT 'product_restaurant', restaurant_key
    FROM flatten_menu ANTI JOIN dim_restaurants ON restaurant_id = restaurant_key
    UNION ALL
    SELECT 'sale_order', order_id FROM flatten_product_payments ANTI JOIN dim_orders ON order_key = order_id
    UNION ALL
    SELECT 'sale_product', product_id FROM flatten_product_payments ANTI JOIN dim_products USING (product_id)
    UNION ALL
    SELECT 'delivery_courier', courier_id FROM stg_deliveries ANTI JOIN dim_couriers USING (courier_id)
)
SELECT relation, parent_key, count(*) AS child_count FROM orphans WHERE parent_key IS NOT NULL GROUP BY ALL
