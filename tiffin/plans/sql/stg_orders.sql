SELECT object_id, update_ts, order_date, final_status, CAST(len(order_items) AS INTEGER) AS item_count
FROM first_orders
