SELECT *
FROM sound_orders
WHERE user_key IN (SELECT user_id FROM dim_users)
    AND restaurant_key IN (SELECT restaurant_id FROM dim_restaurants)
