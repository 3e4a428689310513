SELECT
    event_id, line_no, order_key, CAST(order_ts AS DATE) AS order_date, order_status, user_login, restaurant_name,
    product_name, quantity, total_sum, courier_name, delivery_ts
FROM fact_product_sales
JOIN dim_orders AS header USING (order_key)
JOIN dim_users ON user_id = user_key
JOIN dim_restaurants ON restaurant_id = header.restaurant_key
JOIN dim_products AS product ON product_id = product_key AND product.active_from = product_active_from
LEFT JOIN fact_deliveries ON order_id = order_key
LEFT JOIN dim_couriers ON courier_id = courier_key
