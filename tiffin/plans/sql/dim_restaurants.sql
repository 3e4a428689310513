SELECT object_id AS restaurant_id, restaurant_name, update_ts AS active_from, TIMESTAMP '2099-12-31' AS active_to
FROM first_restaurants
WHERE restaurant_name IS NOT NULL
