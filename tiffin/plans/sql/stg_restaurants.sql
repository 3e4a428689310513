SELECT object_id, update_ts, restaurant_name, CAST(len(menu) AS INTEGER) AS menu_size FROM first_restaurants
