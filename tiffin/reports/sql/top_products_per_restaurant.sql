WITH products AS (
    SELECT restaurant_key, product_key, CAST(sum(quantity) AS BIGINT) AS units, sum(total_sum) AS revenue
    FROM closed_sales
    GROUP BY ALL
)
SELECT
    restaurant_key, CAST(row_number() OVER (menu ORDER BY revenue DESC, product_key) AS INTEGER) AS place,
    product_key, units, revenue, revenue / nullif(sum(revenue) OVER menu, 0) AS revenue_share
FROM products
WINDOW menu AS (PARTITION BY restaurant_key)
QUALIFY place <= 5
