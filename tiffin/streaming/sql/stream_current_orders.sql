SELECT object_id, restaurant.id AS restaurant_key, order_date, final_status, update_ts, first_fetched_at
FROM latest_orders
JOIN (SELECT object_id, min(fetched_at) AS first_fetched_at FROM order_docs GROUP BY 1) USING (object_id)
