-- The staged menu items that break no rule of the product dimension.
SELECT *
FROM flatten_menu
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND product_price BETWEEN 0 AND 999000000.99
