SELECT
    object_id AS order_key, order_user.id AS user_key, restaurant.id AS restaurant_key,
    date_trunc('second', order_date) AS order_ts, final_status AS order_status
FROM first_orders
