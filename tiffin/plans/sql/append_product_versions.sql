WITH items AS (
    SELECT object_id, update_ts, fetched_at, generate_subscripts(menu, 1) AS menu_position, unnest(menu) AS item
    FROM restaurant_docs
    WHERE update_ts > TIMESTAMP '2022-01-01'
),
versions AS (
    SELECT *
    FROM items
    WHERE item.id IS NOT NULL AND item.name IS NOT NULL AND round(item.price, 2) BETWEEN 0 AND 999000000.99
    QUALIFY row_number() OVER (PARTITION BY item.id, update_ts ORDER BY fetched_at, object_id, menu_position) = 1
)
SELECT
    item.id AS product_id, update_ts AS active_from,
    lead(update_ts, 1, TIMESTAMP '2099-12-31') OVER (PARTITION BY item.id ORDER BY update_ts) AS active_to,
    object_id AS restaurant_key, item.name AS product_name,
    CAST(round(item.price, 2) AS DECIMAL(14, 2)) AS product_price
FROM versions
