-- Every element of the staged menus, priced in cents.
SELECT
    restaurant_key, active_from, CAST(menu_position AS INTEGER) AS menu_position, item.id AS product_id,
    item.name AS product_name, CAST(round(item.price, 2) AS DECIMAL(38, 2)) AS product_price
FROM (
    SELECT
        object_id AS restaurant_key, update_ts AS active_from, generate_subscripts(menu, 1) AS menu_position,
        unnest(menu) AS item
    FROM first_restaurants
)
