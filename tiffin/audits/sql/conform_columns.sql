WITH batch AS (
    SELECT
        restaurant_name, item.id AS product_id, round(item.price, 2) AS price,
        length(restaurant_name) > 255 AS long_name, abs(round(item.price, 2)) > 999999999999.99 AS large_price
    FROM (SELECT restaurant_name, unnest(menu) AS item FROM restaurant_docs)
)
SELECT
    CASE WHEN NOT long_name THEN restaurant_name END AS restaurant_name,
    product_id,
    CAST(CASE WHEN NOT large_price THEN price END AS DECIMAL(14, 2)) AS price,
    0 AS quantity,
    concat_ws(',', CASE WHEN long_name THEN 'restaurant_name' END, CASE WHEN large_price THEN 'price' END)
        AS misfits
FROM batch
