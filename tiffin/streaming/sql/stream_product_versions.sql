SELECT
    product_id, active_from, active_to,
    CAST(row_number() OVER (PARTITION BY product_id ORDER BY active_from) AS INTEGER) AS version_no,
    restaurant_key, product_name, product_price
FROM append_product_versions
