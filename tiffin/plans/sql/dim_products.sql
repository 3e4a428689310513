WITH versions AS (
    SELECT *
    FROM sound_menu_items
    WHERE restaurant_key IN (SELECT restaurant_id FROM dim_restaurants)
    QUALIFY row_number() OVER (PARTITION BY product_id, active_from ORDER BY restaurant_key, menu_position) = 1
)
SELECT
    restaurant_key, product_id, product_name, CAST(product_price AS DECIMAL(14, 2)) AS product_price, active_from,
    lead(active_from, 1, TIMESTAMP '2099-12-31') OVER (PARTITION BY product_id ORDER BY active_from) AS active_to
FROM versions
