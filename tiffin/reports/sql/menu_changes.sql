WITH versions AS (
    SELECT *, dense_rank() OVER (PARTITION BY object_id ORDER BY update_ts) AS version_no
    FROM restaurant_docs
    WHERE update_ts IS NOT NULL AND menu IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY object_id, update_ts ORDER BY fetched_at) = 1
),
items AS (
    SELECT object_id, version_no, item.id AS product_id, item
    FROM (SELECT *, generate_subscripts(menu, 1) AS menu_position, unnest(menu) AS item FROM versions)
    WHERE item.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY object_id, version_no, item.id ORDER BY menu_position) = 1
)
SELECT
    object_id AS restaurant_key, update_ts, product_id,
    CASE WHEN was IS NULL THEN 'added' WHEN item IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    was.name AS old_name, item.name AS new_name, was.price AS old_price, item.price AS new_price
FROM items
FULL JOIN (SELECT object_id, version_no + 1 AS version_no, product_id, item AS was FROM items)
    USING (object_id, version_no, product_id)
JOIN versions USING (object_id, version_no)
WHERE version_no > 1 AND was IS DISTINCT FROM item
