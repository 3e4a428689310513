WITH RECURSIVE baskets AS (
    SELECT
        object_id, restaurant.id AS restaurant_key, order_items,
        count(*) OVER (PARTITION BY restaurant.id) AS restaurant_orders
    FROM latest_orders
    WHERE final_status = 'CLOSED' AND restaurant.id IS NOT NULL
),
common_items AS (
    SELECT * EXCLUDE (order_items)
    FROM (SELECT *, unnest(list_distinct([item.id FOR item IN order_items])) AS product_id FROM baskets)
    QUALIFY count(*) OVER (PARTITION BY restaurant_key, product_id) >= greatest(5, restaurant_orders * 0.02)
),
subsets AS (
    SELECT object_id, restaurant_key, restaurant_orders, [product_id] AS members FROM common_items
    UNION ALL
    SELECT subsets.* REPLACE (list_append(members, product_id) AS members)
    FROM subsets
    JOIN common_items USING (object_id)
    WHERE product_id > members[-1] AND len(members) < 4
)
SELECT
    restaurant_key, array_to_string(members, ',') AS product_ids, CAST(len(members) AS INTEGER) AS set_size,
    count(*) AS order_count, restaurant_orders
FROM subsets
WHERE len(members) > 1
GROUP BY restaurant_key, members, restaurant_orders
HAVING count(*) >= greatest(5, restaurant_orders * 0.02)
